-- with: model_views
SELECT * FROM (
  SELECT incident_address, COUNT(*) AS requests,
    CAST(rank() OVER (ORDER BY COUNT(*) DESC) AS INTEGER) AS address_rank
  FROM analysis_view GROUP BY incident_address)
WHERE address_rank <= 20
