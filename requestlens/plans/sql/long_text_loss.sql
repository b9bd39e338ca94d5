-- with: model_views
SELECT CASE WHEN resolution_description IS NULL THEN 'null'
            WHEN length(resolution_description) <= 256 THEN '0-256'
            WHEN length(resolution_description) <= 512 THEN '257-512'
            ELSE '513+' END AS length_class,
  COUNT(*) AS requests,
  CAST(coalesce(SUM(greatest(length(resolution_description) - 512, 0)), 0) AS BIGINT) AS chars_lost,
  COUNT(*) FILTER (WHERE resolution_description LIKE '%took action%'
                     AND NOT substring(resolution_description, 1, 256) LIKE '%took action%') AS missed_actions
FROM snapshot
GROUP BY 1
