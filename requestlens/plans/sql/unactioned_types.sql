-- with: model_views
SELECT complaint_type_name, descriptor, COUNT(*) AS count_of_descriptor,
  complaint_type_name || ', ' || descriptor AS complaint_type,
  CAST(0 AS BIGINT) AS sum_of_actions, CAST(0 AS DECIMAL(5, 2)) AS action_rate
FROM hotspot_rows
GROUP BY complaint_type_name, descriptor
HAVING COUNT(*) FILTER (WHERE resolution_description_1 LIKE '%took action%') = 0
ORDER BY count_of_descriptor DESC
