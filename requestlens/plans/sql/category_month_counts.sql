-- with: model_views
SELECT f.complaint_type, d.year, d.month, COUNT(*) AS requests
FROM fact f JOIN dim_date d ON d.date_key = f.created_date_key
GROUP BY 1, 2, 3
