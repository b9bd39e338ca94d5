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
)
SELECT page_id, extract_id, record_index, r.unique_key, r.created_date, r.closed_date, r.agency, r.agency_name, r.complaint_type, r.descriptor, r.location_type, r.incident_zip, r.incident_address, r.street_name, r.cross_street_1, r.cross_street_2, r.intersection_street_1, r.intersection_street_2, r.address_type, r.city, r.landmark, r.status, r.resolution_description, r.resolution_action_updated_date, r.community_board, r.bbl, r.borough, r.x_coordinate_state_plane, r.y_coordinate_state_plane, r.open_data_channel_type, r.park_facility_name, r.park_borough, r.latitude, r.longitude, r.location FROM landed
