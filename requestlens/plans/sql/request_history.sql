WITH v AS (
  SELECT unique_key, extract_id, COUNT(*) AS copies, any_value(status) AS status
  FROM service_requests GROUP BY unique_key, extract_id
), f AS (
  SELECT *, lag(status) OVER (PARTITION BY unique_key ORDER BY extract_id) AS prev,
    row_number() OVER (PARTITION BY unique_key ORDER BY extract_id) AS rn
  FROM v
)
SELECT unique_key, COUNT(*) AS versions, CAST(SUM(copies) AS BIGINT) AS copies,
  MIN(extract_id) AS first_extract_id, MAX(extract_id) AS last_extract_id,
  first(status ORDER BY extract_id) AS first_status,
  first(status ORDER BY extract_id DESC) AS last_status,
  COUNT(*) FILTER (WHERE rn > 1 AND status IS DISTINCT FROM prev) AS status_changes
FROM f GROUP BY unique_key
