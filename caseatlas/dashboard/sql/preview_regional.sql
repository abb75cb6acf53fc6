WITH totals AS (
  SELECT updated, country_region, admin_region_1, admin_region_2,
    if(NOT isnan(latitude), latitude, 0) AS latitude,
    if(NOT isnan(longitude), longitude, 0) AS longitude,
    sum(deaths_change)::BIGINT AS death, sum(confirmed_change)::BIGINT AS confirmed
  FROM reports
  WHERE updated IS NOT NULL
    AND country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
  GROUP BY ALL
)
SELECT updated, concat_ws(', ', country_region, admin_region_1, admin_region_2) AS region,
  latitude, longitude, death, confirmed
FROM totals
ORDER BY updated, country_region, admin_region_1 NULLS FIRST, admin_region_2 NULLS FIRST,
  latitude, longitude
LIMIT 100
