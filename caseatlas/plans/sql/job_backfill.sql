WITH daily AS (
  SELECT * FROM reports
  WHERE country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
),
regional AS (
  SELECT updated, country_region, admin_region_1, admin_region_2,
    if(NOT isnan(latitude), latitude, 0) AS latitude,
    if(NOT isnan(longitude), longitude, 0) AS longitude,
    sum(deaths_change)::BIGINT AS death, sum(confirmed_change)::BIGINT AS confirmed
  FROM daily
  WHERE updated IS NOT NULL
  GROUP BY ALL
),
country AS (
  SELECT updated, country_region,
    sum(deaths_change)::BIGINT AS death, sum(confirmed_change)::BIGINT AS confirmed
  FROM daily
  WHERE updated IS NOT NULL
  GROUP BY ALL
),
stored AS (
  SELECT 'daily' AS target, updated, confirmed_change AS confirmed, deaths_change AS death
  FROM daily
  UNION ALL
  SELECT 'regional', updated, confirmed, death
  FROM regional
  WHERE greatest(confirmed, death) <= 2147483647
    AND greatest(abs(latitude), abs(longitude)) < 10000
    AND length(concat_ws(', ', country_region, admin_region_1, admin_region_2)) <= 128
  UNION ALL
  SELECT 'country', updated, confirmed, death
  FROM country
  WHERE greatest(confirmed, death) <= 2147483647 AND length(country_region) <= 32
)
SELECT target, updated, count(*) AS row_count,
  sum(confirmed)::BIGINT AS confirmed, sum(death)::BIGINT AS death
FROM stored
GROUP BY ALL
