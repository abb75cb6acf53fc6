SELECT region, latitude, longitude, min(updated) AS time, sum(death)::BIGINT AS death
FROM regional_based
GROUP BY ALL
HAVING sum(death) <> 0
