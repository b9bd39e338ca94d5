-- with: model_views
SELECT complaint_type_name, descriptor, COUNT(*) AS count_of_descriptor,
  complaint_type_name || ', ' || descriptor AS complaint_type,
  COUNT(*) FILTER (WHERE resolution_description_1 LIKE '%took action%') AS sum_of_actions,
  CAST(round(CAST(COUNT(*) FILTER (WHERE resolution_description_1 LIKE '%took action%') AS DECIMAL(20, 0))
             * 100 / COUNT(*), 2) AS DECIMAL(5, 2)) AS action_rate
FROM hotspot_rows
GROUP BY complaint_type_name, descriptor
ORDER BY count_of_descriptor DESC
