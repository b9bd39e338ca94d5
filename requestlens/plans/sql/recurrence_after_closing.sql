-- with: model_views
, dated AS (
  SELECT *, CAST(strptime(CAST(created_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS created,
    CAST(strptime(CAST(closed_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS closed,
    coalesce(contains(resolution_description_1, 'took action'), false) AS action
  FROM analysis_view
), judged AS (
  SELECT d.complaint_type, d.action, EXISTS (
      SELECT 1 FROM dated e
      WHERE e.incident_address = d.incident_address AND e.complaint_type = d.complaint_type
        AND e.created > d.closed AND e.created <= d.closed + 30) AS returned
  FROM dated d
  WHERE d.closed >= d.created AND d.closed + 30 <= (SELECT max(created) FROM dated)
)
SELECT complaint_type, action, count(*) AS requests, count(*) FILTER (returned) AS recurred,
  CAST(round(count(*) FILTER (returned) * 100 / CAST(count(*) AS DECIMAL(18, 4)), 2) AS DECIMAL(5, 2)) AS recurrence_rate
FROM judged GROUP BY complaint_type, action
