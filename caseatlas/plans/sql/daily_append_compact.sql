SELECT updated, count(*) AS row_count,
  sum(confirmed_change)::BIGINT AS confirmed, sum(deaths_change)::BIGINT AS death,
  count(DISTINCT coalesce(strftime(load_time, '%Y-%m'), 'unknown')) AS deliveries,
  ceil(count(*) / 262144)::BIGINT AS file_count
FROM reports
WHERE updated IS NOT NULL
  AND country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
GROUP BY updated
