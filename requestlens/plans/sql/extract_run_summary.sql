WITH v AS (
  SELECT * FROM service_requests
  QUALIFY row_number() OVER (PARTITION BY unique_key, extract_id) = 1
), c AS (
  SELECT unique_key, extract_id, COUNT(*) AS copies FROM service_requests GROUP BY 1, 2
), seq AS (
  SELECT *, lag(extract_id) OVER (PARTITION BY unique_key ORDER BY extract_id) AS prev_extract FROM c
), chg AS (
  SELECT s.extract_id, s.copies, s.prev_extract IS NULL AS is_new,
    s.prev_extract IS NOT NULL AND (a.created_date IS DISTINCT FROM b.created_date OR a.closed_date IS DISTINCT FROM b.closed_date OR a.agency IS DISTINCT FROM b.agency OR a.agency_name IS DISTINCT FROM b.agency_name OR a.complaint_type IS DISTINCT FROM b.complaint_type OR a.descriptor IS DISTINCT FROM b.descriptor OR a.location_type IS DISTINCT FROM b.location_type OR a.incident_zip IS DISTINCT FROM b.incident_zip OR a.incident_address IS DISTINCT FROM b.incident_address OR a.street_name IS DISTINCT FROM b.street_name OR a.cross_street_1 IS DISTINCT FROM b.cross_street_1 OR a.cross_street_2 IS DISTINCT FROM b.cross_street_2 OR a.intersection_street_1 IS DISTINCT FROM b.intersection_street_1 OR a.intersection_street_2 IS DISTINCT FROM b.intersection_street_2 OR a.address_type IS DISTINCT FROM b.address_type OR a.city IS DISTINCT FROM b.city OR a.landmark IS DISTINCT FROM b.landmark OR a.status IS DISTINCT FROM b.status OR a.resolution_description IS DISTINCT FROM b.resolution_description OR a.resolution_action_updated_date IS DISTINCT FROM b.resolution_action_updated_date OR a.community_board IS DISTINCT FROM b.community_board OR a.bbl IS DISTINCT FROM b.bbl OR a.borough IS DISTINCT FROM b.borough OR a.x_coordinate_state_plane IS DISTINCT FROM b.x_coordinate_state_plane OR a.y_coordinate_state_plane IS DISTINCT FROM b.y_coordinate_state_plane OR a.open_data_channel_type IS DISTINCT FROM b.open_data_channel_type OR a.park_facility_name IS DISTINCT FROM b.park_facility_name OR a.park_borough IS DISTINCT FROM b.park_borough OR a.latitude IS DISTINCT FROM b.latitude OR a.longitude IS DISTINCT FROM b.longitude OR (a.location IS NULL) <> (b.location IS NULL) OR a.location.latitude IS DISTINCT FROM b.location.latitude OR a.location.longitude IS DISTINCT FROM b.location.longitude OR a.location.human_address IS DISTINCT FROM b.location.human_address) AS changed
  FROM seq s
  JOIN v a ON a.unique_key IS NOT DISTINCT FROM s.unique_key AND a.extract_id = s.extract_id
  LEFT JOIN v b ON b.unique_key IS NOT DISTINCT FROM s.unique_key AND b.extract_id = s.prev_extract
), per_run AS (
  SELECT extract_id, SUM(copies) AS n_rows, COUNT(*) AS distinct_keys,
    COUNT(*) FILTER (WHERE is_new) AS new_keys, COUNT(*) FILTER (WHERE changed) AS changed_keys
  FROM chg GROUP BY extract_id
)
SELECT r.extract_id, r.run_kind, r.status,
  CAST(coalesce(p.n_rows, 0) AS BIGINT) AS "rows",
  CAST(coalesce(p.distinct_keys, 0) AS BIGINT) AS distinct_keys,
  CAST(coalesce(p.new_keys, 0) AS BIGINT) AS new_keys,
  CAST(coalesce(p.changed_keys, 0) AS BIGINT) AS changed_keys,
  CAST(coalesce(p.n_rows, 0) - coalesce(p.distinct_keys, 0) AS BIGINT) AS repeated_rows
FROM extract_runs r LEFT JOIN per_run p ON p.extract_id = r.extract_id
ORDER BY r.extract_id
