WITH measured AS (
  SELECT 'confirmed' AS measure, confirmed AS value, * FROM regional_based
  UNION ALL
  SELECT 'death', death, * FROM regional_based
),
points AS (
  SELECT measure, region, latitude, longitude, sum(value)::BIGINT AS metric
  FROM measured
  WHERE updated BETWEEN DATE '2024-03-25' AND DATE '2024-03-31'
  GROUP BY ALL
)
SELECT *,
  CASE measure
    WHEN 'confirmed' THEN len(list_filter([100, 1000, 5000, 10000], lambda t: metric >= t))::INTEGER
    ELSE len(list_filter([10, 100, 500, 1000], lambda t: metric >= t))::INTEGER
  END AS band
FROM points
WHERE metric <> 0
