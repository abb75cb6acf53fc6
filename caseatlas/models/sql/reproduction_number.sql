WITH reported AS (
  SELECT country_region, admin_region_1, admin_region_2, updated, sum(confirmed_change) AS cases
  FROM reports
  WHERE updated BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
    AND country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
  GROUP BY ALL
),
covering AS (
  SELECT *, min(updated) OVER place AS first_day, max(updated) OVER place AS last_day,
    coalesce(updated - lag(updated) OVER (place ORDER BY updated), 1) AS covered
  FROM reported
  WINDOW place AS (PARTITION BY country_region, admin_region_1, admin_region_2)
),
counted AS (
  SELECT * REPLACE (updated - back AS updated), (cases + covered - 1 - back) // covered AS spread
  FROM (SELECT *, unnest(range(covered))::INTEGER AS back FROM covering)
),
weights AS (
  SELECT lag, pow(lag, 3) * exp(-lag / 1.25) / sum(pow(lag, 3) * exp(-lag / 1.25)) OVER () AS weight
  FROM generate_series(1, 14) AS lags(lag)
),
effects AS (
  SELECT (lag + days_back)::INTEGER AS age, sum(weight) AS weight
  FROM (SELECT *, unnest(range(7)) AS days_back FROM weights)
  GROUP BY ALL
),
weekly AS (
  SELECT country_region, admin_region_1, admin_region_2, updated + age AS updated,
    sum(spread) FILTER (age < 7)::BIGINT AS cases_7d,
    sum(spread * weight) AS infectious
  FROM (SELECT *, unnest(range(21))::INTEGER AS age FROM counted) aged LEFT JOIN effects USING (age)
  WHERE aged.updated + age BETWEEN first_day + 20 AND last_day
  GROUP BY ALL
)
SELECT * EXCLUDE (infectious),
  (cases_7d + 1) / (infectious + 0.2) AS r, sqrt(cases_7d + 1) / (infectious + 0.2) AS r_sd
FROM weekly
WHERE cases_7d >= 12 AND round(infectious, 6) >= 12
