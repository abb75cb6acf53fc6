WITH days AS (
  SELECT country_region, admin_region_1, admin_region_2, updated,
    sum(confirmed_change)::BIGINT AS reported
  FROM reports
  WHERE updated IS NOT NULL AND confirmed_change IS NOT NULL AND country_region <> 'Worldwide'
  GROUP BY ALL
),
totals AS (
  SELECT *, sum(reported) OVER (
    PARTITION BY country_region, admin_region_1, admin_region_2 ORDER BY updated
  ) AS total
  FROM days
),
levels AS (
  SELECT *, greatest(0, min(total) OVER (
    PARTITION BY country_region, admin_region_1, admin_region_2 ORDER BY updated
    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
  )) AS level
  FROM totals
)
SELECT country_region, admin_region_1, admin_region_2, updated, reported,
  (level - lag(level, 1, 0) OVER (
    PARTITION BY country_region, admin_region_1, admin_region_2 ORDER BY updated
  ))::BIGINT AS adjusted
FROM levels
