WITH states AS (
  SELECT 'before' AS state, * FROM reports_prior
  UNION ALL
  SELECT 'after', * FROM reports_prior WHERE updated < DATE '2024-03-01'
  UNION ALL
  SELECT 'after', * FROM reports WHERE updated >= DATE '2024-03-01'
),
totals AS (
  SELECT state, updated, country_region, count(*) AS reports,
    sum(deaths_change)::BIGINT AS death, sum(confirmed_change)::BIGINT AS confirmed
  FROM states
  WHERE updated IS NOT NULL
    AND country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
  GROUP BY ALL
),
phases(phase, target, state) AS (
  VALUES ('stopped', 'daily', 'after'), ('stopped', 'country', 'before'),
    ('restarted', 'daily', 'after'), ('restarted', 'country', 'after')
)
SELECT phase, target, updated,
  sum(CASE target WHEN 'daily' THEN reports ELSE 1 END)::BIGINT AS row_count,
  sum(confirmed)::BIGINT AS confirmed, sum(death)::BIGINT AS death
FROM phases JOIN totals USING (state)
WHERE target = 'daily'
  OR (length(country_region) <= 32 AND greatest(confirmed, death) <= 2147483647)
GROUP BY ALL
