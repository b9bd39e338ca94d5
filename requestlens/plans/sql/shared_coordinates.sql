-- with: model_views
SELECT latitude, longitude, COUNT(*) AS addresses, MIN(incident_address) AS first_address
FROM dim_location
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY latitude, longitude
HAVING COUNT(*) >= 2
