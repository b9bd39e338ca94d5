SELECT extract_id, COUNT(*) AS "rows",
  COUNT(*) FILTER (WHERE created_date IS NOT NULL AND (CASE WHEN regexp_matches(created_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND (length(created_date) = 10 OR substr(created_date, 11, 1) = 'T') THEN CAST(try_strptime(substr(created_date, 1, 10), '%Y-%m-%d') AS DATE) END) IS NULL) AS bad_created,
  COUNT(*) FILTER (WHERE created_date IS NULL) AS null_created,
  COUNT(*) FILTER (WHERE closed_date IS NOT NULL AND (CASE WHEN regexp_matches(closed_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND (length(closed_date) = 10 OR substr(closed_date, 11, 1) = 'T') THEN CAST(try_strptime(substr(closed_date, 1, 10), '%Y-%m-%d') AS DATE) END) IS NULL) AS bad_closed,
  COUNT(*) FILTER (WHERE location IS NOT NULL
                     AND ((location.latitude IS NOT NULL AND TRY_CAST(location.latitude AS DOUBLE) IS NULL) OR (location.longitude IS NOT NULL AND TRY_CAST(location.longitude AS DOUBLE) IS NULL))) AS bad_coordinates,
  COUNT(*) FILTER (WHERE location IS NULL) AS null_location,
  COUNT(*) FILTER (WHERE incident_address IS NULL) AS null_address,
  COUNT(*) FILTER (WHERE incident_zip IS NULL) AS null_zip
FROM service_requests
GROUP BY extract_id
