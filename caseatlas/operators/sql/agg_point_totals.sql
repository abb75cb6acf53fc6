SELECT region, latitude, longitude, min(updated) AS time,
  sum(confirmed)::BIGINT AS confirmed, sum(death)::BIGINT AS death
FROM regional_based
GROUP BY ALL
