SELECT min(updated) AS time, sum(confirmed)::BIGINT AS metric, latitude, longitude, region
FROM regional_based
WHERE updated BETWEEN DATE '2024-03-25' AND DATE '2024-03-31'
GROUP BY ALL
ORDER BY time
