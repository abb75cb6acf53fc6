SELECT country_region, admin_region_1, admin_region_2, count(*) AS records,
  min(updated) AS first_day, max(updated) AS last_day, sum(confirmed_change)::BIGINT AS confirmed,
  first(confirmed_change ORDER BY updated DESC, id DESC) AS last_confirmed
FROM (SELECT DISTINCT ON (id) * FROM reports)
WHERE updated IS NOT NULL
  AND country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
GROUP BY ALL
