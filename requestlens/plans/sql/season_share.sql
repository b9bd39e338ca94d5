-- with: model_views
SELECT CAST(created_date_key // 10000 AS INTEGER) AS year, latitude, longitude,
  COUNT(*) AS year_requests,
  COUNT(*) FILTER (WHERE created_date_key % 10000 BETWEEN 928 AND 1004) AS window_requests,
  COUNT(*) FILTER (WHERE created_date_key % 10000 BETWEEN 928 AND 1004) / COUNT(*) AS window_share
FROM topic GROUP BY 1, latitude, longitude
