-- The star schema written as DuckDB common table expressions over the
-- tables service_requests, api_pages and extract_runs. Query files that
-- start with "-- with: model_views" are appended to this prefix.
WITH snapshot AS (
  SELECT * FROM service_requests
  QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY extract_id DESC) = 1
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(created_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND (length(created_date) = 10 OR substr(created_date, 11, 1) = 'T')
         THEN CAST(try_strptime(substr(created_date, 1, 10), '%Y-%m-%d') AS DATE) END AS created_day,
    CASE WHEN regexp_matches(closed_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND (length(closed_date) = 10 OR substr(closed_date, 11, 1) = 'T')
         THEN CAST(try_strptime(substr(closed_date, 1, 10), '%Y-%m-%d') AS DATE) END AS closed_day
  FROM snapshot
),
scope AS (
  SELECT * FROM parsed
  WHERE created_day IS NOT NULL AND year(created_day) >= 2014
    AND complaint_type IN ('Animal Abuse', 'Animal-Abuse', 'Unsanitary Animal Pvt Property',
                           'Dead Animal', 'Unsanitary Animal Facility',
                           'Animal Facility - No Permit', 'Blocked Driveway', 'Dirty Conditions')
    AND borough = 'BROOKLYN'
),
clean AS (
  SELECT unique_key, created_day AS created_date, closed_day AS closed_date,
    CASE WHEN complaint_type = 'Animal-Abuse' THEN 'Animal Abuse' ELSE complaint_type END AS complaint_type,
    incident_zip, incident_address, location_type, descriptor,
    TRY_CAST(location.latitude AS DOUBLE) AS latitude,
    TRY_CAST(location.longitude AS DOUBLE) AS longitude,
    cross_street_1, cross_street_2,
    substring(resolution_description, 1, 256) AS resolution_description_1,
    substring(resolution_description, 257, 256) AS resolution_description_2,
    resolution_description
  FROM scope
),
dim_date AS (
  SELECT DISTINCT d AS date,
    CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
    CAST(year(d) AS INTEGER) AS year,
    CAST(month(d) AS INTEGER) AS month,
    CAST(dayofyear(d) AS INTEGER) AS dayofyear
  FROM (SELECT created_date AS d FROM clean UNION ALL SELECT closed_date AS d FROM clean)
  WHERE d IS NOT NULL
),
dim_location AS (
  SELECT incident_address || ', ' || incident_zip AS location_key, incident_address, incident_zip,
    location_type, latitude, longitude, cross_street_1, cross_street_2
  FROM clean
  WHERE incident_address IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY incident_address
                             ORDER BY incident_zip IS NULL, unique_key) = 1
),
fact AS (
  SELECT c.unique_key,
    CAST(strftime(c.created_date, '%Y%m%d') AS INTEGER) AS created_date_key,
    CAST(strftime(c.closed_date, '%Y%m%d') AS INTEGER) AS closed_date_key,
    c.complaint_type, c.descriptor, l.location_key,
    c.resolution_description_1, c.resolution_description_2
  FROM clean c
  JOIN dim_location l ON c.incident_address = l.incident_address AND c.incident_zip = l.incident_zip
  WHERE c.created_date IS NOT NULL
),
dim_complaint_type AS (
  SELECT * FROM (VALUES (1, 'Animal Abuse'), (2, 'Unsanitary Animal Pvt Property'),
                        (3, 'Dead Animal'), (4, 'Unsanitary Animal Facility'),
                        (5, 'Animal Facility - No Permit'), (6, 'Blocked Driveway'),
                        (7, 'Dirty Conditions')) t(complaint_type_key, complaint_type_name)
),
analysis_view AS (
  SELECT f.unique_key, f.created_date_key, f.closed_date_key, k.complaint_type_key,
    f.complaint_type, f.descriptor, l.incident_address, l.latitude, l.longitude,
    f.resolution_description_1, f.resolution_description_2
  FROM fact f
  JOIN dim_location l ON f.location_key = l.location_key
  LEFT JOIN dim_complaint_type k ON k.complaint_type_name = f.complaint_type
),
topic AS (
  SELECT * FROM analysis_view WHERE complaint_type_key = 1 AND descriptor = 'Tortured'
),
hotspots AS (
  SELECT latitude, longitude, COUNT(*) AS count_of_the_location,
    MIN(incident_address) AS incident_address
  FROM topic
  WHERE created_date_key BETWEEN 20220928 AND 20221004
  GROUP BY latitude, longitude
  HAVING COUNT(*) >= 10
),
hotspot_rows AS (
  SELECT v.*, k.complaint_type_name
  FROM analysis_view v
  LEFT JOIN dim_complaint_type k ON k.complaint_type_key = v.complaint_type_key
  WHERE v.created_date_key BETWEEN 20220928 AND 20221004
    AND v.incident_address IN (SELECT incident_address FROM hotspots)
)
