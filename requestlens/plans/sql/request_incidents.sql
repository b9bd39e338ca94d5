-- with: model_views
, dated AS (
  SELECT *, CAST(strptime(CAST(created_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM analysis_view
), marked AS (
  SELECT *, CASE WHEN day - lag(day) OVER w <= 7 THEN 0 ELSE 1 END AS starts
  FROM dated WINDOW w AS (PARTITION BY incident_address, complaint_type, descriptor ORDER BY day, unique_key)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY incident_address, complaint_type, descriptor ORDER BY day, unique_key) AS incident
  FROM marked
)
SELECT incident_address, complaint_type, descriptor, min(day) AS first_date, max(day) AS last_date, count(*) AS requests,
  count(*) FILTER (contains(resolution_description_1, 'took action')) AS actions,
  count(*) FILTER (closed_date_key IS NULL) AS open_requests
FROM numbered
GROUP BY incident_address, complaint_type, descriptor, incident
