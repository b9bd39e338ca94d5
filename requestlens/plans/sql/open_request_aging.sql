-- with: model_views
, as_of_day AS (SELECT max(created_date) AS d FROM clean)
, open_rows AS (
  SELECT c.complaint_type, c.created_date, CAST(a.d - c.created_date AS INTEGER) AS age
  FROM clean c, as_of_day a
  WHERE c.created_date <= a.d AND (c.closed_date IS NULL OR c.closed_date > a.d)
)
SELECT complaint_type,
  CASE WHEN age <= 6 THEN '0-6' WHEN age <= 29 THEN '7-29' WHEN age <= 89 THEN '30-89' ELSE '90+' END AS age_bucket,
  COUNT(*) AS open_requests, MIN(created_date) AS oldest_created
FROM open_rows
GROUP BY 1, 2
