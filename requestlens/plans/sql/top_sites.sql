-- with: model_views
SELECT * FROM (
  SELECT *, CAST(rank() OVER (ORDER BY count_of_the_location DESC) AS INTEGER) AS site_rank
  FROM hotspots)
WHERE site_rank <= 2
