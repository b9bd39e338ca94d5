-- with: model_views
SELECT CASE WHEN created_day IS NULL THEN 'no_created_date'
            WHEN year(created_day) < 2014 THEN 'before_min_year'
            WHEN complaint_type IS NULL OR complaint_type NOT IN ('Animal Abuse', 'Animal-Abuse', 'Unsanitary Animal Pvt Property', 'Dead Animal', 'Unsanitary Animal Facility', 'Animal Facility - No Permit', 'Blocked Driveway', 'Dirty Conditions') THEN 'other_category'
            WHEN borough IS NULL OR borough <> 'BROOKLYN' THEN 'other_borough'
            ELSE 'in_scope' END AS reason,
  COUNT(*) AS requests
FROM parsed
GROUP BY 1
