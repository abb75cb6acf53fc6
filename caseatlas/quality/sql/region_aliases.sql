-- NaN is found by its text, because DuckDB takes isnan to be false from Parquet statistics.
WITH RECURSIVE points AS (
  SELECT DISTINCT region, latitude, longitude
  FROM regional_based
  WHERE region <> '' AND latitude <> 0 AND longitude <> 0
    AND concat(latitude, longitude) NOT LIKE '%nan%'
),
links AS (
  SELECT DISTINCT a.region AS one, b.region AS other
  FROM points a JOIN points b USING (latitude, longitude)
),
sizes AS (
  SELECT region AS member, count(*) AS row_count FROM regional_based GROUP BY region
),
reached(region, member) AS (
  SELECT member, member FROM sizes
  UNION
  SELECT region, other FROM reached JOIN links ON one = member
)
SELECT region, first(member ORDER BY row_count DESC, member) AS main_region, count(*) AS group_size
FROM reached JOIN sizes USING (member)
GROUP BY region
