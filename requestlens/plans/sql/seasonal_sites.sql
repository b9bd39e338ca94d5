-- with: model_views
, septembers AS (
  SELECT latitude, longitude, incident_address FROM topic
  WHERE created_date_key // 100 % 100 = 9 AND created_date_key // 10000 < 2022
)
SELECT latitude, longitude, COUNT(*) AS count_of_the_location, MIN(incident_address) AS incident_address
FROM septembers GROUP BY ALL
