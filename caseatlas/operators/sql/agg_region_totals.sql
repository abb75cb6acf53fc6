SELECT region, sum(confirmed)::BIGINT AS confirmed, sum(death)::BIGINT AS death
FROM regional_based
GROUP BY region
