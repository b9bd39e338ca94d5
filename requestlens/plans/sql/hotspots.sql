-- with: model_views
SELECT * FROM hotspots
