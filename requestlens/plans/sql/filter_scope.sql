-- with: model_views
SELECT * EXCLUDE (created_day, closed_day) FROM scope
