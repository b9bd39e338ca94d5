-- with: model_views
SELECT unique_key, created_day AS created_date, closed_day AS closed_date,
  CAST(created_day - closed_day AS INTEGER) AS days_early
FROM parsed
WHERE closed_day < created_day
