WITH totals AS (
  SELECT date_trunc('week', updated)::DATE AS week,
    concat_ws(', ', country_region, admin_region_1, admin_region_2) AS region,
    sum(confirmed_change)::BIGINT AS metric
  FROM reports
  WHERE updated IS NOT NULL
    AND country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
  GROUP BY ALL
)
SELECT week, row_number() OVER (PARTITION BY week ORDER BY metric DESC, region)::INTEGER AS rank,
  region, metric
FROM totals
QUALIFY rank <= 10
