SELECT updated, country, death, confirmed
FROM country_based
WHERE updated < DATE '2024-01-08'
UNION ALL
SELECT updated, country_region, sum(deaths_change)::INTEGER, sum(confirmed_change)::INTEGER
FROM reports
WHERE updated >= DATE '2024-01-08' AND length(country_region) <= 32
  AND country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
GROUP BY updated, country_region
HAVING greatest(sum(deaths_change), sum(confirmed_change)) <= 2147483647
