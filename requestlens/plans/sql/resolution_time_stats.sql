-- with: model_views
, d AS (
  SELECT complaint_type, closed_date_key,
    CAST(CAST(strptime(CAST(closed_date_key AS VARCHAR), '%Y%m%d') AS DATE) - CAST(strptime(CAST(created_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS INTEGER) AS days
  FROM fact
)
, ranked AS (
  SELECT complaint_type, days,
    row_number() OVER (PARTITION BY complaint_type ORDER BY days) AS rn,
    COUNT(*) OVER (PARTITION BY complaint_type) AS n
  FROM d WHERE closed_date_key IS NOT NULL
)
, q AS (
  SELECT complaint_type,
    MIN(days) FILTER (WHERE rn * 2 >= n) AS median_days,
    MIN(days) FILTER (WHERE rn * 10 >= n * 9) AS p90_days
  FROM ranked GROUP BY complaint_type
)
SELECT c.complaint_type, c.closed_requests, c.open_requests,
  CAST(q.median_days AS INTEGER) AS median_days, CAST(q.p90_days AS INTEGER) AS p90_days
FROM (
  SELECT complaint_type,
    COUNT(*) FILTER (WHERE closed_date_key IS NOT NULL) AS closed_requests,
    COUNT(*) FILTER (WHERE closed_date_key IS NULL) AS open_requests
  FROM d GROUP BY complaint_type
) c LEFT JOIN q ON q.complaint_type IS NOT DISTINCT FROM c.complaint_type
