-- with: model_views
, pairs AS (
  SELECT incident_address, incident_zip, COUNT(*) AS requests
  FROM scope
  WHERE incident_address IS NOT NULL AND incident_zip IS NOT NULL
  GROUP BY incident_address, incident_zip
)
SELECT p.incident_address, p.incident_zip, p.requests,
  coalesce(p.incident_zip = l.incident_zip, false) AS is_surviving
FROM pairs p LEFT JOIN dim_location l ON l.incident_address = p.incident_address
WHERE p.incident_address IN (SELECT incident_address FROM pairs GROUP BY 1 HAVING COUNT(*) >= 2)
