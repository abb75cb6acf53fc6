WITH named AS (
  SELECT concat_ws(', ', country_region, admin_region_1, admin_region_2) AS region,
    country_region, admin_region_1, admin_region_2, count(*) AS row_count
  FROM reports
  WHERE country_region IS NOT NULL
  GROUP BY ALL
)
SELECT region, country_region, admin_region_1, admin_region_2,
  count(*) OVER (PARTITION BY region) AS places, row_count
FROM named
QUALIFY places > 1
