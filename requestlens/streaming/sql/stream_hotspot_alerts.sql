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
), topic AS (
  SELECT extract_id,
    TRY_CAST(location.latitude AS DOUBLE) AS latitude,
    TRY_CAST(location.longitude AS DOUBLE) AS longitude
  FROM firsts
  WHERE in_scope AND complaint_type IN ('Animal Abuse', 'Animal-Abuse') AND descriptor = 'Tortured'
    AND created_day BETWEEN DATE '2022-09-28' AND DATE '2022-10-04'
), per_extract AS (
  SELECT latitude, longitude, extract_id, COUNT(*) AS n
  FROM topic WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY 1, 2, 3
), running AS (
  SELECT *, SUM(n) OVER (PARTITION BY latitude, longitude ORDER BY extract_id) AS cum FROM per_extract
)
SELECT latitude, longitude,
  MIN(extract_id) FILTER (WHERE cum >= 10) AS alert_extract_id,
  CAST(SUM(n) AS BIGINT) AS final_count
FROM running
GROUP BY latitude, longitude
HAVING MIN(extract_id) FILTER (WHERE cum >= 10) IS NOT NULL
