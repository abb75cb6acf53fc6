WITH days AS (
  SELECT country_region, admin_region_1, admin_region_2, updated,
    sum(confirmed_change)::BIGINT AS confirmed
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
),
filled AS (
  SELECT a.*, b.confirmed IS NOT NULL AS reported, coalesce(b.confirmed, 0) AS confirmed
  FROM calendar a LEFT JOIN days b ON a.updated = b.updated AND a.country_region = b.country_region
    AND a.admin_region_1 IS NOT DISTINCT FROM b.admin_region_1
    AND a.admin_region_2 IS NOT DISTINCT FROM b.admin_region_2
)
SELECT *,
  CASE WHEN row_number() OVER place > 6 THEN avg(confirmed) OVER (place ROWS 6 PRECEDING) END
    AS mean_7d,
  sum(confirmed) OVER place::BIGINT AS running_confirmed
FROM filled
WINDOW place AS (PARTITION BY country_region, admin_region_1, admin_region_2 ORDER BY updated)
