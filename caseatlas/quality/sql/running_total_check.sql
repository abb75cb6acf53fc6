WITH kept AS (
  SELECT * FROM reports
  WHERE updated IS NOT NULL AND country_region IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY updated, country_region, admin_region_1, admin_region_2
    ORDER BY load_time DESC NULLS LAST, id DESC
  ) = 1
)
SELECT country_region, admin_region_1, admin_region_2, updated,
  lag(updated) OVER place AS previous_day, confirmed_change,
  confirmed_total::BIGINT - lag(confirmed_total) OVER place AS implied_change
FROM kept
WINDOW place AS (PARTITION BY country_region, admin_region_1, admin_region_2 ORDER BY updated)
QUALIFY implied_change <> confirmed_change
