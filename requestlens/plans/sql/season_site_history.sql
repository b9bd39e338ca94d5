-- with: model_views
SELECT CAST(created_date_key // 10000 AS INTEGER) AS year, latitude, longitude,
  COUNT(*) AS request_count, MIN(incident_address) AS incident_address,
  COUNT(*) >= 10 AS is_hotspot
FROM topic
WHERE created_date_key % 10000 BETWEEN 928 AND 1004
GROUP BY 1, latitude, longitude
