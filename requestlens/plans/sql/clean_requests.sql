SELECT unique_key,
  CASE WHEN regexp_matches(created_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND (length(created_date) = 10 OR substr(created_date, 11, 1) = 'T')
       THEN CAST(try_strptime(substr(created_date, 1, 10), '%Y-%m-%d') AS DATE) END AS created_date,
  CASE WHEN regexp_matches(closed_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND (length(closed_date) = 10 OR substr(closed_date, 11, 1) = 'T')
       THEN CAST(try_strptime(substr(closed_date, 1, 10), '%Y-%m-%d') AS DATE) END AS closed_date,
  CASE WHEN complaint_type = 'Animal-Abuse' THEN 'Animal Abuse' ELSE complaint_type END AS complaint_type,
  incident_zip, incident_address, location_type, descriptor,
  TRY_CAST(location.latitude AS DOUBLE) AS latitude,
  TRY_CAST(location.longitude AS DOUBLE) AS longitude,
  cross_street_1, cross_street_2,
  substring(resolution_description, 1, 256) AS resolution_description_1,
  substring(resolution_description, 257, 256) AS resolution_description_2
FROM service_requests
