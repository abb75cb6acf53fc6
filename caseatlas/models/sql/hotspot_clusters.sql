-- NaN is found by its text, because DuckDB takes isnan to be false from Parquet statistics.
WITH RECURSIVE hot AS (
  SELECT region, latitude, longitude, sum(confirmed)::BIGINT AS confirmed, min(id) AS id
  FROM regional_based
  WHERE updated BETWEEN DATE '2024-03-25' AND DATE '2024-03-31'
    AND abs(latitude) <= 90 AND abs(longitude) <= 180
    AND concat(latitude, longitude) NOT LIKE '%nan%'
    AND latitude <> 0 AND longitude <> 0
  GROUP BY ALL
  HAVING sum(confirmed) >= 100
),
links AS (
  SELECT a.id AS one, b.id AS other
  FROM hot a JOIN hot b ON b.latitude BETWEEN a.latitude - 0.5 AND a.latitude + 0.5
  WHERE 2 * 6371 * asin(least(1, sqrt(
    pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
      * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
  ))) <= 50
),
reached(id, member) AS (
  SELECT id, id FROM hot
  UNION
  SELECT id, other FROM reached JOIN links ON one = member
)
SELECT a.region, a.latitude, a.longitude, a.confirmed,
  min(b.id) AS cluster_id, count(*) AS cluster_points, sum(b.confirmed)::BIGINT AS cluster_confirmed
FROM hot a JOIN reached USING (id) JOIN hot b ON b.id = member
GROUP BY ALL
