-- with: model_views
SELECT complaint_type_name, descriptor, COUNT(*) AS count_of_descriptor,
  complaint_type_name || ', ' || descriptor AS complaint_type
FROM hotspot_rows
GROUP BY complaint_type_name, descriptor
ORDER BY count_of_descriptor DESC
