-- with: model_views
, hist AS (
  SELECT CAST(created_date_key // 10000 AS INTEGER) AS year, latitude, longitude,
    COUNT(*) AS request_count, MIN(incident_address) AS incident_address
  FROM topic WHERE created_date_key % 10000 BETWEEN 928 AND 1004
  GROUP BY 1, latitude, longitude
)
SELECT latitude, longitude,
  COUNT(*) FILTER (WHERE request_count >= 10) AS hotspot_years,
  MIN(year) FILTER (WHERE request_count >= 10) AS first_year,
  MAX(year) FILTER (WHERE request_count >= 10) AS last_year,
  CAST(SUM(request_count) AS BIGINT) AS total_requests,
  MIN(incident_address) AS incident_address
FROM hist GROUP BY latitude, longitude
HAVING COUNT(*) FILTER (WHERE request_count >= 10) >= 2
