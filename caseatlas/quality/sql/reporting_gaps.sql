WITH days AS (
  SELECT DISTINCT country_region, admin_region_1, admin_region_2, updated
  FROM reports
  WHERE country_region IS NOT NULL AND updated BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
),
silent AS (
  SELECT country_region, admin_region_1, admin_region_2,
    unnest(generate_series(min(updated), DATE '2024-03-31', INTERVAL 1 DAY))::DATE AS updated
  FROM days
  GROUP BY country_region, admin_region_1, admin_region_2
  EXCEPT
  SELECT * FROM days
),
islands AS (
  SELECT *, updated - row_number() OVER (
    PARTITION BY country_region, admin_region_1, admin_region_2 ORDER BY updated
  )::INTEGER AS island
  FROM silent
)
SELECT country_region, admin_region_1, admin_region_2,
  min(updated) AS gap_start, max(updated) AS gap_end, count(*)::INTEGER AS days,
  max(updated) = DATE '2024-03-31' AS ongoing
FROM islands
GROUP BY country_region, admin_region_1, admin_region_2, island
