WITH points AS (
  SELECT date_trunc('week', updated)::DATE AS week,
    concat_ws(', ', country_region, admin_region_1, admin_region_2) AS region,
    if(NOT isnan(latitude), latitude, 0) AS latitude,
    if(NOT isnan(longitude), longitude, 0) AS longitude,
    sum(confirmed_change)::BIGINT AS confirmed, sum(deaths_change)::BIGINT AS death
  FROM reports
  WHERE updated IS NOT NULL
    AND country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
  GROUP BY ALL
)
SELECT *,
  CASE WHEN confirmed <> 0
    THEN len(list_filter([100, 1000, 5000, 10000], lambda t: confirmed >= t))::INTEGER
  END AS confirmed_band,
  CASE WHEN death <> 0
    THEN len(list_filter([10, 100, 500, 1000], lambda t: death >= t))::INTEGER
  END AS death_band
FROM points
WHERE confirmed <> 0 OR death <> 0
