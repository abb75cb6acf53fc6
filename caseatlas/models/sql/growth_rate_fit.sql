WITH days AS (
  SELECT country_region, admin_region_1, admin_region_2, updated - DATE '2024-03-31' AS t,
    ln(1 + sum(confirmed_change)) AS level
  FROM reports
  WHERE updated BETWEEN DATE '2024-03-04' AND DATE '2024-03-31'
    AND country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
  GROUP BY ALL
)
SELECT country_region, admin_region_1, admin_region_2, count(*)::INTEGER AS days,
  exp(regr_slope(level, t)) AS daily_factor, exp(regr_intercept(level, t)) AS fitted_level
FROM days
GROUP BY ALL
HAVING count(*) >= 14
