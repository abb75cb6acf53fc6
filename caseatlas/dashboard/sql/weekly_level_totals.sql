WITH counted AS (
  SELECT date_trunc('week', updated)::DATE AS week, *
  FROM reports
  WHERE updated IS NOT NULL AND admin_region_2 IS NOT NULL
    AND country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
),
totals AS (
  SELECT week, level,
    CASE WHEN level <> 'world' THEN country_region END AS country_region,
    CASE WHEN level = 'division' THEN admin_region_1 END AS admin_region_1,
    sum(confirmed_change)::BIGINT AS confirmed, sum(deaths_change)::BIGINT AS death
  FROM (SELECT *, unnest(['division', 'country', 'world']) AS level FROM counted)
  GROUP BY ALL
)
SELECT a.*, a.confirmed / nullif(b.confirmed, 0) AS growth
FROM totals a LEFT JOIN totals b ON b.week = a.week - 7 AND b.level = a.level
  AND b.country_region IS NOT DISTINCT FROM a.country_region
  AND b.admin_region_1 IS NOT DISTINCT FROM a.admin_region_1
