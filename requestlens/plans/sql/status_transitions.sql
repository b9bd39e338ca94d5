WITH v AS (
  SELECT unique_key, extract_id, any_value(status) AS status
  FROM service_requests GROUP BY unique_key, extract_id
), f AS (
  SELECT *, lag(status) OVER (PARTITION BY unique_key ORDER BY extract_id) AS from_status,
    row_number() OVER (PARTITION BY unique_key ORDER BY extract_id) AS n
  FROM v
)
SELECT from_status, status AS to_status, COUNT(*) AS transitions, COUNT(DISTINCT unique_key) AS requests
FROM f
WHERE n > 1 AND status IS DISTINCT FROM from_status
GROUP BY from_status, status
