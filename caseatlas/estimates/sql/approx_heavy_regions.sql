SELECT region, sum(confirmed)::BIGINT AS estimate, sum(sum(confirmed)) OVER ()::BIGINT AS total
FROM regional_based
WHERE confirmed > 0
GROUP BY region
QUALIFY estimate * 10000 >= total
