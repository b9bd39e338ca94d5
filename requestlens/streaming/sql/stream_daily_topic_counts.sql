WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(created_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND (length(created_date) = 10 OR substr(created_date, 11, 1) = 'T') THEN CAST(try_strptime(substr(created_date, 1, 10), '%Y-%m-%d') AS DATE) END AS created_day,
    CASE WHEN regexp_matches(closed_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND (length(closed_date) = 10 OR substr(closed_date, 11, 1) = 'T') THEN CAST(try_strptime(substr(closed_date, 1, 10), '%Y-%m-%d') AS DATE) END AS closed_day
  FROM service_requests
), scoped AS (
  SELECT *, coalesce(created_day IS NOT NULL AND year(created_day) >= 2014
                     AND complaint_type IN ('Animal Abuse', 'Animal-Abuse', 'Unsanitary Animal Pvt Property', 'Dead Animal', 'Unsanitary Animal Facility', 'Animal Facility - No Permit', 'Blocked Driveway', 'Dirty Conditions') AND borough = 'BROOKLYN', false) AS in_scope
  FROM parsed
), firsts AS (
  SELECT * FROM scoped
  QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY extract_id) = 1
), horizon AS (
  SELECT extract_id, MAX(created_day) AS max_created FROM parsed GROUP BY extract_id
), topic AS (
  SELECT f.created_day,
    (SELECT MAX(h.max_created) FROM horizon h WHERE h.extract_id < f.extract_id) AS seen
  FROM firsts f
  WHERE f.in_scope AND f.complaint_type IN ('Animal Abuse', 'Animal-Abuse') AND f.descriptor = 'Tortured'
)
SELECT created_day AS created_date,
  COUNT(*) FILTER (WHERE NOT coalesce(created_day < seen - 14, false)) AS on_time,
  COUNT(*) FILTER (WHERE coalesce(created_day < seen - 14, false)) AS late
FROM topic
GROUP BY created_day
