SELECT g.extract_id, g.status, g.window_from, g.window_to,
  (SELECT MIN(o.extract_id) FROM extract_runs o
   WHERE o.status = 'succeeded' AND o.extract_id > g.extract_id
     AND (o.window_from IS NULL OR (g.window_from IS NOT NULL AND o.window_from <= g.window_from))
     AND o.window_to >= g.window_to) AS covered_by,
  (SELECT COUNT(*) FROM service_requests s WHERE s.extract_id = g.extract_id) AS partial_rows
FROM extract_runs g
WHERE g.status <> 'succeeded'
