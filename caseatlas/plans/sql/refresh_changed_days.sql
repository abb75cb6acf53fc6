WITH daily AS (
  SELECT * REPLACE (
    if(NOT isnan(latitude), latitude, 0) AS latitude,
    if(NOT isnan(longitude), longitude, 0) AS longitude,
    coalesce(confirmed_total, 0) AS confirmed_total,
    coalesce(deaths_total, 0) AS deaths_total,
    coalesce(recovered_change, 0) AS recovered_change
  )
  FROM (SELECT false AS is_new, * FROM reports_prior UNION ALL SELECT true, * FROM reports)
  WHERE updated IS NOT NULL
    AND country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
),
copies AS (
  SELECT * EXCLUDE (is_new),
    count(*) FILTER (NOT is_new) AS old_copies, count(*) FILTER (is_new) AS new_copies
  FROM daily
  GROUP BY ALL
)
SELECT updated,
  CASE
    WHEN sum(old_copies) = 0 THEN 'added'
    WHEN sum(new_copies) = 0 THEN 'removed'
    WHEN bool_and(old_copies = new_copies) THEN 'kept'
    ELSE 'replaced'
  END AS action,
  sum(old_copies)::BIGINT AS rows_before,
  sum(new_copies)::BIGINT AS rows_after,
  sum(new_copies * confirmed_change)::BIGINT AS confirmed_after
FROM copies
GROUP BY updated
