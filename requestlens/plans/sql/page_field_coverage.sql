WITH classified AS (
  SELECT *,
    coalesce(status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(CAST(json_extract(body, '$[*]') AS JSON[]),
                                                lambda x: json_type(x) = 'OBJECT')), true), false) AS usable
  FROM api_pages
), ranked AS (
  SELECT *,
    usable AND row_number() OVER (PARTITION BY extract_id, key_from, page_offset
                                  ORDER BY usable DESC, attempt, page_id) = 1 AS chosen,
    bool_or(usable) OVER (PARTITION BY extract_id, key_from, page_offset) AS slot_landed
  FROM classified
), records AS (
  SELECT page_id, extract_id, from_json(body, '[{"unique_key":"VARCHAR", "created_date":"VARCHAR", "closed_date":"VARCHAR", "agency":"VARCHAR", "agency_name":"VARCHAR", "complaint_type":"VARCHAR", "descriptor":"VARCHAR", "location_type":"VARCHAR", "incident_zip":"VARCHAR", "incident_address":"VARCHAR", "street_name":"VARCHAR", "cross_street_1":"VARCHAR", "cross_street_2":"VARCHAR", "intersection_street_1":"VARCHAR", "intersection_street_2":"VARCHAR", "address_type":"VARCHAR", "city":"VARCHAR", "landmark":"VARCHAR", "status":"VARCHAR", "resolution_description":"VARCHAR", "resolution_action_updated_date":"VARCHAR", "community_board":"VARCHAR", "bbl":"VARCHAR", "borough":"VARCHAR", "x_coordinate_state_plane":"VARCHAR", "y_coordinate_state_plane":"VARCHAR", "open_data_channel_type":"VARCHAR", "park_facility_name":"VARCHAR", "park_borough":"VARCHAR", "latitude":"VARCHAR", "longitude":"VARCHAR", "location":{"latitude":"VARCHAR","longitude":"VARCHAR","human_address":"VARCHAR"}}]') AS arr FROM ranked WHERE chosen
), landed AS (
  SELECT page_id, extract_id, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS record_index,
    unnest(arr) AS r
  FROM records
), per_extract AS (
  SELECT extract_id, COUNT(*) AS records,
    COUNT(r.unique_key) AS "unique_key",
    COUNT(r.created_date) AS "created_date",
    COUNT(r.closed_date) AS "closed_date",
    COUNT(r.agency) AS "agency",
    COUNT(r.agency_name) AS "agency_name",
    COUNT(r.complaint_type) AS "complaint_type",
    COUNT(r.descriptor) AS "descriptor",
    COUNT(r.location_type) AS "location_type",
    COUNT(r.incident_zip) AS "incident_zip",
    COUNT(r.incident_address) AS "incident_address",
    COUNT(r.street_name) AS "street_name",
    COUNT(r.cross_street_1) AS "cross_street_1",
    COUNT(r.cross_street_2) AS "cross_street_2",
    COUNT(r.intersection_street_1) AS "intersection_street_1",
    COUNT(r.intersection_street_2) AS "intersection_street_2",
    COUNT(r.address_type) AS "address_type",
    COUNT(r.city) AS "city",
    COUNT(r.landmark) AS "landmark",
    COUNT(r.status) AS "status",
    COUNT(r.resolution_description) AS "resolution_description",
    COUNT(r.resolution_action_updated_date) AS "resolution_action_updated_date",
    COUNT(r.community_board) AS "community_board",
    COUNT(r.bbl) AS "bbl",
    COUNT(r.borough) AS "borough",
    COUNT(r.x_coordinate_state_plane) AS "x_coordinate_state_plane",
    COUNT(r.y_coordinate_state_plane) AS "y_coordinate_state_plane",
    COUNT(r.open_data_channel_type) AS "open_data_channel_type",
    COUNT(r.park_facility_name) AS "park_facility_name",
    COUNT(r.park_borough) AS "park_borough",
    COUNT(r.latitude) AS "latitude",
    COUNT(r.longitude) AS "longitude",
    COUNT(r.location.latitude) AS "location.latitude",
    COUNT(r.location.longitude) AS "location.longitude",
    COUNT(r.location.human_address) AS "location.human_address"
  FROM landed GROUP BY extract_id
)
SELECT extract_id, field, records, CAST(present AS BIGINT) AS present
FROM (UNPIVOT per_extract ON COLUMNS(* EXCLUDE (extract_id, records)) INTO NAME field VALUE present)
