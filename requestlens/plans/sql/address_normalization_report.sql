-- with: model_views
, places AS (
  SELECT lower(rtrim(incident_address, ' ')) AS place, incident_address, location_key FROM dim_location
)
SELECT place, incident_address, location_key,
  (SELECT count(*) FROM clean c WHERE c.incident_address = p.incident_address) AS requests,
  (SELECT count(*) FROM places q WHERE q.place = p.place) AS spellings
FROM places p
WHERE (SELECT count(*) FROM places q WHERE q.place = p.place) > 1
