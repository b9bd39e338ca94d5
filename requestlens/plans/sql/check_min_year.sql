-- with: model_views
SELECT date_key, year FROM dim_date
WHERE date_key = (SELECT min(date_key) FROM dim_date) AND year < 2014
