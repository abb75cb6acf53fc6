WITH regional AS (
  SELECT 'confirmed' AS measure, confirmed AS value, * FROM regional_based
  UNION ALL
  SELECT 'deaths', death, * FROM regional_based
),
countries AS (
  SELECT 'confirmed' AS measure, confirmed AS value, * FROM country_based
  UNION ALL
  SELECT 'deaths', death, * FROM country_based
)
SELECT 'map_' || measure AS panel, region AS name, min(updated) AS time, latitude, longitude,
  sum(value)::BIGINT AS metric
FROM regional
WHERE updated BETWEEN DATE '2024-03-25' AND DATE '2024-03-31'
GROUP BY ALL
UNION ALL
SELECT 'top_' || measure, region, NULL, NULL, NULL, sum(value)::BIGINT
FROM regional
WHERE updated BETWEEN DATE '2024-03-25' AND DATE '2024-03-31'
GROUP BY measure, region
QUALIFY row_number() OVER (PARTITION BY measure ORDER BY sum(value) DESC, region) <= 10
UNION ALL
SELECT 'trend_' || measure, country, updated, NULL, NULL, value
FROM countries
WHERE country = 'Veldoria' AND updated BETWEEN DATE '2024-03-25' AND DATE '2024-03-31'
UNION ALL
SELECT DISTINCT 'countries', country, NULL::DATE, NULL::DOUBLE, NULL::DOUBLE, NULL::BIGINT
FROM country_based
