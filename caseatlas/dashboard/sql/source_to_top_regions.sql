WITH totals AS (
  SELECT concat_ws(', ', country_region, admin_region_1, admin_region_2) AS region,
    sum(confirmed_change)::BIGINT AS metric
  FROM reports
  WHERE updated BETWEEN DATE '2024-03-25' AND DATE '2024-03-31'
    AND country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
  GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY metric DESC, region)::INTEGER AS rank, region, metric
FROM totals
QUALIFY rank <= 10
