-- with: model_views
SELECT * FROM dim_location
