-- with: model_views
, trend AS (
  SELECT d.year, COUNT(*) AS request_count
  FROM topic t JOIN dim_date d ON t.created_date_key = d.date_key
  WHERE d.month = 9 GROUP BY d.year
)
SELECT a.year, a.request_count, b.request_count AS previous_count,
  a.request_count - b.request_count AS change
FROM trend a LEFT JOIN trend b ON b.year = a.year - 1
ORDER BY a.year
