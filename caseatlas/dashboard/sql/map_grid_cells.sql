-- NaN is found by its text, because DuckDB takes isnan to be false from Parquet statistics.
SELECT date_trunc('week', updated)::DATE AS week, zoom,
  floor(latitude / degrees)::INTEGER AS cell_y, floor(longitude / degrees)::INTEGER AS cell_x,
  count(DISTINCT region) AS regions,
  sum(confirmed)::BIGINT AS confirmed, sum(death)::BIGINT AS death
FROM (
  SELECT *, unnest([0, 1, 2, 3]) AS zoom, unnest([8, 2, 0.5, 0.125]) AS degrees FROM regional_based
)
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
  AND concat(latitude, longitude) NOT LIKE '%nan%'
  AND latitude <> 0 AND longitude <> 0
GROUP BY ALL
