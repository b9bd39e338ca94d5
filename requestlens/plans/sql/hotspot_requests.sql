-- with: model_views
SELECT unique_key, created_date_key, complaint_type, descriptor, incident_address,
  resolution_description_1, coalesce(resolution_description_1 LIKE '%took action%', false) AS actioned
FROM hotspot_rows
