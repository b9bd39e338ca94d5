-- with: model_views
SELECT complaint_type, descriptor, COUNT(*) AS requests,
  CAST(round(CAST(COUNT(*) AS DECIMAL(20, 0)) * 100
             / SUM(COUNT(*)) OVER (PARTITION BY complaint_type), 2) AS DECIMAL(5, 2)) AS share_pct
FROM fact
GROUP BY complaint_type, descriptor
