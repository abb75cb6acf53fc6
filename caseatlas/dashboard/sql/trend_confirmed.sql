SELECT updated AS time, confirmed::BIGINT AS metric
FROM country_based
WHERE country = 'Veldoria' AND updated BETWEEN DATE '2024-03-25' AND DATE '2024-03-31'
ORDER BY time
