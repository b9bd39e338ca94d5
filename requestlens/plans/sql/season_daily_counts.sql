-- with: model_views
SELECT created_date_key, CAST(created_date_key // 10000 AS INTEGER) AS year, COUNT(*) AS requests
FROM topic WHERE created_date_key % 10000 BETWEEN 915 AND 1015
GROUP BY created_date_key
