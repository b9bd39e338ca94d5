-- with: model_views
SELECT CAST(year(created_day) AS INTEGER) AS year, open_data_channel_type, COUNT(*) AS requests,
  COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY year(created_day)) AS share
FROM scope
GROUP BY year(created_day), open_data_channel_type
