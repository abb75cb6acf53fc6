WITH days AS (
  SELECT country_region, admin_region_1, admin_region_2, updated,
    sum(confirmed_change)::BIGINT AS cases
  FROM reports
  WHERE updated BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
    AND country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
  GROUP BY ALL
),
calendar AS (
  SELECT country_region, admin_region_1, admin_region_2,
    unnest(generate_series(min(updated), max(updated), INTERVAL 1 DAY))::DATE AS updated
  FROM days
  GROUP BY country_region, admin_region_1, admin_region_2
)
SELECT a.*, CASE WHEN a.updated = b.updated THEN cases END AS reported,
  (cases + row_number() OVER (covered ORDER BY a.updated) - 1) // count(*) OVER covered AS spread
FROM calendar a ASOF JOIN days b ON a.updated <= b.updated AND a.country_region = b.country_region
  AND a.admin_region_1 IS NOT DISTINCT FROM b.admin_region_1
  AND a.admin_region_2 IS NOT DISTINCT FROM b.admin_region_2
WINDOW covered AS (PARTITION BY b.country_region, b.admin_region_1, b.admin_region_2, b.updated)
