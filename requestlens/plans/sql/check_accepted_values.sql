-- with: model_views
SELECT complaint_type, COUNT(*) AS "rows" FROM fact
WHERE complaint_type IS NULL OR complaint_type NOT IN ('Animal Abuse', 'Unsanitary Animal Pvt Property', 'Dead Animal', 'Unsanitary Animal Facility', 'Animal Facility - No Permit', 'Blocked Driveway', 'Dirty Conditions')
GROUP BY complaint_type
