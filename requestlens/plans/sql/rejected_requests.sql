-- with: model_views
SELECT c.unique_key,
  CASE WHEN c.created_date IS NULL THEN 'no_created_date'
       WHEN c.incident_address IS NULL THEN 'no_address'
       WHEN c.incident_zip IS NULL THEN 'no_zip'
       ELSE 'zip_mismatch' END AS reason,
  c.incident_address, c.incident_zip
FROM clean c
WHERE c.unique_key NOT IN (SELECT unique_key FROM fact)
