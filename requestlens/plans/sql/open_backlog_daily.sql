-- with: model_views
, f AS (SELECT CAST(strptime(CAST(created_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS c, CAST(strptime(CAST(closed_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS x FROM fact)
, days AS (
  SELECT CAST(unnest(generate_series((SELECT min(c) FROM f), (SELECT max(c) FROM f), INTERVAL 1 DAY)) AS DATE) AS day
)
SELECT day, (SELECT COUNT(*) FROM f WHERE f.c <= days.day AND (f.x IS NULL OR f.x > days.day)) AS open_requests
FROM days
