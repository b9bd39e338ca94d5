-- with: model_views
SELECT * FROM analysis_view
