-- with: model_views
, sound AS (
  SELECT * FROM clean WHERE closed_date IS NULL OR year(closed_date) >= 2014
), places AS (
  SELECT incident_address, incident_zip FROM sound WHERE incident_address IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY incident_address ORDER BY incident_zip IS NULL, unique_key) = 1
)
SELECT unique_key, CAST(strftime(created_date, '%Y%m%d') AS INTEGER) AS created_date_key,
  CAST(strftime(closed_date, '%Y%m%d') AS INTEGER) AS closed_date_key, complaint_type, descriptor,
  incident_address || ', ' || incident_zip AS location_key, resolution_description_1, resolution_description_2
FROM sound JOIN places USING (incident_address, incident_zip)
