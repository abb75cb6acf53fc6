SELECT min(id) AS id, updated, region, latitude, longitude, death, confirmed,
  count(*) - 1 AS removed
FROM regional_based
GROUP BY ALL
