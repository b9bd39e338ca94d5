-- with: model_views
SELECT resolution_description_1, COUNT(*) AS request_count
FROM topic
WHERE created_date_key BETWEEN 20220928 AND 20221003
GROUP BY resolution_description_1
