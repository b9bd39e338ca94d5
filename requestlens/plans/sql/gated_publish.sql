-- with: model_views
, counts AS (
  SELECT 'not_empty' AS "check",
         CAST(CASE WHEN (SELECT COUNT(*) FROM dim_date) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations
  UNION ALL
  SELECT 'min_year', (SELECT COUNT(*) FROM dim_date WHERE year < 2014)
  UNION ALL
  SELECT 'accepted_values',
         (SELECT COUNT(*) FROM fact WHERE complaint_type IS NULL OR complaint_type NOT IN ('Animal Abuse', 'Unsanitary Animal Pvt Property', 'Dead Animal', 'Unsanitary Animal Facility', 'Animal Facility - No Permit', 'Blocked Driveway', 'Dirty Conditions'))
  UNION ALL
  SELECT 'unique_key',
         (SELECT COUNT(*) FROM (SELECT unique_key FROM fact GROUP BY unique_key HAVING COUNT(*) > 1))
)
SELECT "check", violations, violations = 0 AS passed FROM counts
