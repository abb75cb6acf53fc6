WITH levelled AS (
  SELECT *,
    CASE WHEN admin_region_2 IS NOT NULL THEN 2 WHEN admin_region_1 IS NOT NULL THEN 1 ELSE 0 END
      AS own_level,
    min(own_level) OVER (PARTITION BY updated, country_region) AS level
  FROM reports
  WHERE updated IS NOT NULL
    AND country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
)
SELECT updated, country_region AS country, level,
  sum(confirmed_change) FILTER (own_level = level)::BIGINT AS confirmed,
  sum(deaths_change) FILTER (own_level = level)::BIGINT AS death,
  sum(confirmed_change)::BIGINT AS confirmed_all_levels
FROM levelled
GROUP BY ALL
