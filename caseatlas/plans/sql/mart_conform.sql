WITH daily AS (
  SELECT * FROM reports
  WHERE country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
),
places AS (
  SELECT updated, country_region, admin_region_1, admin_region_2,
    if(NOT isnan(latitude), latitude, 0) AS latitude,
    if(NOT isnan(longitude), longitude, 0) AS longitude,
    sum(deaths_change)::BIGINT AS death, sum(confirmed_change)::BIGINT AS confirmed
  FROM daily
  GROUP BY ALL
),
candidates AS (
  SELECT 'regional' AS target, updated,
    concat_ws(', ', country_region, admin_region_1, admin_region_2) AS name,
    latitude, longitude, death, confirmed
  FROM places
  UNION ALL
  SELECT 'country', updated, country_region, NULL, NULL,
    sum(deaths_change)::BIGINT AS death, sum(confirmed_change)::BIGINT AS confirmed
  FROM daily
  GROUP BY updated, country_region
)
SELECT *,
  CASE
    WHEN updated IS NULL THEN 'no_date'
    WHEN length(name) > CASE target WHEN 'regional' THEN 128 ELSE 32 END THEN 'name_too_long'
    WHEN greatest(abs(latitude), abs(longitude)) >= 10000 THEN 'bad_coordinate'
    WHEN greatest(death, confirmed) > 2147483647 THEN 'sum_too_large'
  END AS reason
FROM candidates
WHERE reason IS NOT NULL
