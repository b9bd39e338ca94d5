-- with: model_views
SELECT d.year, COUNT(*) AS request_count
FROM topic t JOIN dim_date d ON t.created_date_key = d.date_key
WHERE d.month = 9
GROUP BY d.year
ORDER BY d.year
