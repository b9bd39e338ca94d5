WITH first_rows AS (
  SELECT * FROM service_requests
  QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY extract_id) = 1
), t AS (
  SELECT f.unique_key, f.created_date, f.extract_id AS first_extract_id,
    f.extracted_at AS first_extracted_at,
    CAST(floor((epoch_us(f.extracted_at)
                - epoch_us(CAST(try_strptime(f.created_date, '%Y-%m-%dT%H:%M:%S.%g') AS TIMESTAMP)))
               / 86400000000) AS INTEGER) AS delay_days
  FROM first_rows f LEFT JOIN extract_runs r ON r.extract_id = f.extract_id
  WHERE coalesce(r.run_kind, '') <> 'backfill'
    AND try_strptime(f.created_date, '%Y-%m-%dT%H:%M:%S.%g') IS NOT NULL
)
SELECT * FROM t WHERE delay_days > 7
