WITH days AS (
  SELECT country_region, updated, sum(confirmed_change) AS cases
  FROM reports
  WHERE updated BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
    AND country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
  GROUP BY ALL
),
calendar AS (
  SELECT country_region,
    unnest(generate_series(min(updated) + 3, max(updated) - 3, INTERVAL 1 DAY))::DATE AS day
  FROM days
  GROUP BY country_region
),
ratios AS (
  SELECT country_region, day,
    7 * coalesce(sum(cases) FILTER (updated = day), 0) / sum(cases) AS ratio
  FROM calendar JOIN days USING (country_region)
  WHERE updated BETWEEN day - 3 AND day + 3
  GROUP BY ALL
  HAVING sum(cases) > 0
)
SELECT country_region, (isodow(day) - 1)::INTEGER AS weekday, count(*) AS weeks,
  median(ratio) AS factor
FROM ratios
GROUP BY ALL
