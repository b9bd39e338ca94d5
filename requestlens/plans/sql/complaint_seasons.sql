-- with: model_views
, dated AS (
  SELECT complaint_type, descriptor, created_date_key // 10000 AS year,
    CASE WHEN created_date_key % 10000 = 229 THEN 228 ELSE created_date_key % 10000 END AS month_day
  FROM analysis_view
), ring AS (
  SELECT CAST(strftime(d, '%m%d') AS INTEGER) AS month_day, strftime(d, '%m-%d') AS label,
    CAST(dayofyear(d) AS INTEGER) AS place
  FROM (SELECT CAST(unnest(generate_series(DATE '2001-01-01', DATE '2001-12-31', INTERVAL 1 DAY)) AS DATE) AS d)
), runs AS (
  SELECT complaint_type, descriptor, s.place, s.label, count(*) AS season_requests, count(DISTINCT year) AS season_years
  FROM dated JOIN ring r USING (month_day) JOIN ring s ON (r.place - s.place + 365) % 365 < 7
  GROUP BY complaint_type, descriptor, s.place, s.label
), best AS (
  SELECT * FROM runs
  QUALIFY row_number() OVER (PARTITION BY complaint_type, descriptor ORDER BY season_requests DESC, place) = 1
), totals AS (
  SELECT complaint_type, descriptor, count(*) AS requests FROM dated GROUP BY complaint_type, descriptor
)
SELECT b.complaint_type, b.descriptor, label AS season_start, requests, season_requests, season_years,
  CASE WHEN requests > season_requests
       THEN (season_requests / 7.0::DOUBLE) / ((requests - season_requests) / 358.0::DOUBLE) END AS lift
FROM best b JOIN totals t
  ON b.complaint_type IS NOT DISTINCT FROM t.complaint_type AND b.descriptor IS NOT DISTINCT FROM t.descriptor
