WITH totals AS (
  SELECT country_region, admin_region_1, admin_region_2, updated + days_after::INTEGER AS updated,
    sum(confirmed_change)::BIGINT AS confirmed_7d
  FROM (SELECT *, unnest(range(7)) AS days_after FROM reports)
  WHERE updated IS NOT NULL
    AND country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
  GROUP BY ALL
),
bands AS (
  SELECT *, len(list_filter([100, 1000, 5000, 10000], lambda t: confirmed_7d >= t))::INTEGER AS band
  FROM totals
)
SELECT a.* EXCLUDE (band), coalesce(b.band, 0) AS previous_band, a.band
FROM bands a LEFT JOIN bands b ON b.updated = a.updated - 1 AND a.country_region = b.country_region
  AND a.admin_region_1 IS NOT DISTINCT FROM b.admin_region_1
  AND a.admin_region_2 IS NOT DISTINCT FROM b.admin_region_2
WHERE a.band > previous_band
