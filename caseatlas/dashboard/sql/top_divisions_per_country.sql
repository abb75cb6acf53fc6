WITH weekly AS (
  SELECT date_trunc('week', updated)::DATE AS week, country_region, admin_region_1, admin_region_2,
    sum(confirmed_change)::BIGINT AS confirmed
  FROM reports
  WHERE updated IS NOT NULL AND admin_region_2 IS NOT NULL
    AND country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
  GROUP BY ALL
)
SELECT week, country_region,
  row_number() OVER (
    PARTITION BY week, country_region
    ORDER BY confirmed DESC, admin_region_1 NULLS FIRST, admin_region_2
  )::INTEGER AS rank,
  admin_region_1, admin_region_2, confirmed,
  confirmed / sum(confirmed) OVER (PARTITION BY week, country_region) AS share
FROM weekly
WHERE confirmed > 0
QUALIFY rank <= 10
