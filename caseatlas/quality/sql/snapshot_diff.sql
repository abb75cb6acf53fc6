WITH totals AS (
  SELECT is_new, updated, country_region, admin_region_1, admin_region_2,
    sum(deaths_change)::BIGINT AS death, sum(confirmed_change)::BIGINT AS confirmed
  FROM (SELECT false AS is_new, * FROM reports_prior UNION ALL SELECT true, * FROM reports)
  WHERE updated IS NOT NULL
    AND country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
  GROUP BY ALL
)
SELECT coalesce(a.updated, b.updated) AS updated,
  coalesce(a.country_region, b.country_region) AS country_region,
  coalesce(a.admin_region_1, b.admin_region_1) AS admin_region_1,
  coalesce(a.admin_region_2, b.admin_region_2) AS admin_region_2,
  CASE WHEN a.updated IS NULL THEN 'added' WHEN b.updated IS NULL THEN 'removed' ELSE 'revised' END
    AS change,
  a.confirmed AS old_confirmed, a.death AS old_death,
  b.confirmed AS new_confirmed, b.death AS new_death,
  coalesce(a.updated, b.updated) < DATE '2024-03-28' AS missed
FROM (SELECT * FROM totals WHERE NOT is_new) a FULL JOIN (SELECT * FROM totals WHERE is_new) b
ON a.updated = b.updated AND a.country_region = b.country_region
  AND a.admin_region_1 IS NOT DISTINCT FROM b.admin_region_1
  AND a.admin_region_2 IS NOT DISTINCT FROM b.admin_region_2
WHERE a.confirmed IS DISTINCT FROM b.confirmed OR a.death IS DISTINCT FROM b.death
