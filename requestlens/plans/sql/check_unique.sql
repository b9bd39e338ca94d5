SELECT unique_key, COUNT(*) AS count_of_unique_key
FROM service_requests
WHERE extract_id = 1
  AND year(CASE WHEN regexp_matches(created_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND (length(created_date) = 10 OR substr(created_date, 11, 1) = 'T') THEN CAST(try_strptime(substr(created_date, 1, 10), '%Y-%m-%d') AS DATE) END) >= 2014
  AND complaint_type IN ('Animal Abuse', 'Animal-Abuse', 'Unsanitary Animal Pvt Property', 'Dead Animal', 'Unsanitary Animal Facility', 'Animal Facility - No Permit', 'Blocked Driveway', 'Dirty Conditions')
  AND borough = 'BROOKLYN'
GROUP BY unique_key
HAVING COUNT(*) > 1
