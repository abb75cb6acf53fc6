SELECT region, sum(confirmed)::BIGINT AS metric
FROM regional_based
WHERE updated BETWEEN DATE '2024-03-25' AND DATE '2024-03-31'
GROUP BY region
ORDER BY metric DESC, region
LIMIT 10
