WITH days AS (
  SELECT country_region, updated,
    count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_after,
    coalesce(sum(confirmed_change) FILTER (NOT is_new), 0) AS cases_before,
    coalesce(sum(confirmed_change) FILTER (is_new), 0) AS cases_after
  FROM (SELECT false AS is_new, * FROM reports_prior UNION ALL SELECT true, * FROM reports)
  WHERE updated IS NOT NULL
    AND country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
  GROUP BY ALL
)
SELECT country_region,
  sum(rows_before)::BIGINT AS old_rows, sum(cases_before)::BIGINT AS old_cases,
  sum(rows_after)::BIGINT AS new_rows, sum(cases_after)::BIGINT AS new_cases,
  sum(greatest(rows_before - rows_after, 0))::BIGINT AS lost_rows,
  sum(greatest(cases_before - cases_after, 0))::BIGINT AS lost_cases,
  coalesce(string_agg(updated, ' ' ORDER BY updated) FILTER (rows_after = 0), '') AS lost_days,
  CASE
    WHEN new_rows = 0 THEN 'missing'
    WHEN old_rows = 0 THEN 'new'
    WHEN lost_days <> '' THEN 'lost_days'
    WHEN lost_rows > 0.02 * old_rows THEN 'lost_rows'
    WHEN lost_cases > 0.02 * old_cases THEN 'lost_cases'
    ELSE 'ok'
  END AS verdict
FROM days
GROUP BY country_region
