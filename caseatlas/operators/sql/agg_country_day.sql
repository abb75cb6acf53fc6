SELECT updated, country_region,
  sum(deaths_change)::BIGINT AS death, sum(confirmed_change)::BIGINT AS confirmed
FROM reports
WHERE updated IS NOT NULL
  AND country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
GROUP BY ALL
