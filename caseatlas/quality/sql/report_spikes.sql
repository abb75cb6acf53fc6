WITH days AS (
  SELECT country_region, admin_region_1, admin_region_2, updated,
    sum(confirmed_change)::BIGINT AS confirmed
  FROM reports
  WHERE updated IS NOT NULL
    AND country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
  GROUP BY ALL
)
SELECT *, median(confirmed::DOUBLE) OVER fortnight AS baseline
FROM days
WINDOW fortnight AS (
  PARTITION BY country_region, admin_region_1, admin_region_2 ORDER BY updated
  RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY count(*) OVER fortnight >= 7 AND confirmed >= 100 AND confirmed > 5 * baseline
