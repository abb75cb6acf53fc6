WITH cleaned AS (
  SELECT updated, country_region, admin_region_1, admin_region_2,
    concat_ws(', ', country_region, admin_region_1, admin_region_2) AS region,
    if(NOT isnan(latitude), latitude, 0) AS latitude,
    if(NOT isnan(longitude), longitude, 0) AS longitude, confirmed_change, deaths_change
  FROM reports
  WHERE country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
),
places AS (
  SELECT * EXCLUDE (confirmed_change, deaths_change),
    sum(confirmed_change)::BIGINT AS confirmed, sum(deaths_change)::BIGINT AS death
  FROM cleaned GROUP BY ALL
)
SELECT 1 AS call_no, region AS name, updated AS time, latitude, longitude,
  confirmed_change::BIGINT AS confirmed, deaths_change::BIGINT AS death
FROM cleaned WHERE updated = DATE '2024-02-29'
UNION ALL
SELECT 2, region, updated, latitude, longitude, confirmed, death
FROM places WHERE updated = DATE '2024-03-15'
UNION ALL
SELECT 3, region, min(updated), latitude, longitude, NULL, sum(death)::BIGINT
FROM regional_based WHERE updated BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
GROUP BY region, latitude, longitude
UNION ALL (
  SELECT 4, region, NULL, NULL, NULL, sum(confirmed)::BIGINT AS total, NULL
  FROM regional_based WHERE updated BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
  GROUP BY region ORDER BY total DESC, region LIMIT 10
)
UNION ALL
SELECT 5, country, updated, NULL, NULL, confirmed, NULL
FROM country_based
WHERE country = 'Côte d''Ysmaré' AND updated BETWEEN DATE '2024-02-01' AND DATE '2024-03-15'
