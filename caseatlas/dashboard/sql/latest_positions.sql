SELECT region, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM regional_based
WHERE updated = (SELECT max(updated) FROM regional_based)
GROUP BY region
