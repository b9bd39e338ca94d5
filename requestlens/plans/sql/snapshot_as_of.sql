SELECT * FROM service_requests
WHERE extract_id <= 1
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY extract_id DESC) = 1
