-- with: model_views
SELECT v.complaint_type, d.year, COUNT(*) AS requests,
  COUNT(*) FILTER (WHERE v.resolution_description_1 LIKE '%took action%') AS actions,
  CAST(round(CAST(COUNT(*) FILTER (WHERE v.resolution_description_1 LIKE '%took action%') AS DECIMAL(20, 0))
             * 100 / COUNT(*), 2) AS DECIMAL(5, 2)) AS action_rate
FROM analysis_view v JOIN dim_date d ON d.date_key = v.created_date_key
GROUP BY 1, 2
