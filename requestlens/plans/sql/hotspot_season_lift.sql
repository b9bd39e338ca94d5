-- with: model_views
, counts AS (
  SELECT complaint_type, descriptor,
    count(*) FILTER (created_date_key BETWEEN 20220928 AND 20221004) AS period_requests,
    count(*) FILTER (created_date_key NOT BETWEEN 20220928 AND 20221004) AS other_requests
  FROM analysis_view
  WHERE created_date_key BETWEEN 20220101 AND 20221231
    AND incident_address IN (SELECT incident_address FROM hotspots)
  GROUP BY complaint_type, descriptor
)
SELECT *, CASE WHEN other_requests > 0 THEN (period_requests / 7.0::DOUBLE) / (other_requests / 358.0::DOUBLE) END AS lift
FROM counts
