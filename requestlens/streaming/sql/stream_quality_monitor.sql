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
), keys AS (
  SELECT extract_id, unique_key, COUNT(*) AS n FROM scoped WHERE in_scope GROUP BY 1, 2
), repeated AS (
  SELECT extract_id, COUNT(*) FILTER (WHERE n > 1) AS repeated_keys FROM keys GROUP BY 1
), counts AS (
  SELECT extract_id, COUNT(*) AS "rows",
    COUNT(*) FILTER (WHERE in_scope) AS scope_rows,
    COUNT(*) FILTER (WHERE created_day IS NULL) AS bad_created,
    COUNT(*) FILTER (WHERE in_scope AND year(closed_day) < 2014) AS before_min_year
  FROM scoped GROUP BY extract_id
)
SELECT c.extract_id, c."rows", c.scope_rows, c.bad_created, c.before_min_year,
  CAST(coalesce(r.repeated_keys, 0) AS BIGINT) AS repeated_keys
FROM counts c LEFT JOIN repeated r ON r.extract_id = c.extract_id
