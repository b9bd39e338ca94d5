-- with: model_views
, w AS (
  SELECT latitude, longitude,
    CAST(date_trunc('week', CAST(strptime(CAST(created_date_key AS VARCHAR), '%Y%m%d') AS DATE)) AS DATE) AS week_start, COUNT(*) AS requests
  FROM topic
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY 1, 2, 3
)
, b AS (
  SELECT a.*,
    coalesce((SELECT SUM(p.requests) FROM w p
              WHERE p.latitude = a.latitude AND p.longitude = a.longitude
                AND p.week_start >= a.week_start - INTERVAL 364 DAY
                AND p.week_start < a.week_start), 0) / 52.0 AS baseline
  FROM w a
)
SELECT latitude, longitude, week_start, requests, CAST(baseline AS DOUBLE) AS baseline
FROM b WHERE requests >= 5 AND requests >= 3 * baseline
