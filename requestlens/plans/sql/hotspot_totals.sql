-- with: model_views
, breakdown AS (
  SELECT complaint_type_name || ', ' || descriptor AS complaint_type, COUNT(*) AS n
  FROM hotspot_rows GROUP BY complaint_type_name, descriptor
)
SELECT complaint_type, CAST(SUM(n) AS BIGINT) AS count_of_descriptor, false AS is_total
FROM breakdown GROUP BY complaint_type
UNION ALL
SELECT NULL, CAST(COALESCE(SUM(n), 0) AS BIGINT), true FROM breakdown
