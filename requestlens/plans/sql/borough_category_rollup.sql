-- with: model_views
SELECT 'detail' AS level, borough, complaint_type, COUNT(*) AS requests
FROM snapshot GROUP BY borough, complaint_type
UNION ALL
SELECT 'borough', borough, NULL, COUNT(*) FROM snapshot GROUP BY borough
UNION ALL
SELECT 'total', NULL, NULL, COUNT(*) FROM snapshot
