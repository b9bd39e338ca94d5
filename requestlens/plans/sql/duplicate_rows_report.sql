SELECT unique_key, extract_id, COUNT(*) AS copies
FROM service_requests
GROUP BY unique_key, extract_id
HAVING COUNT(*) >= 2
