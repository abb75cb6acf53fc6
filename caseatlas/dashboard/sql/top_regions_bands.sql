WITH measured AS (
  SELECT 'confirmed' AS measure, confirmed AS value, * FROM regional_based
  UNION ALL
  SELECT 'death', death, * FROM regional_based
),
shown AS (
  SELECT measure, region, sum(value)::BIGINT AS metric
  FROM measured
  WHERE updated BETWEEN DATE '2024-03-25' AND DATE '2024-03-31'
  GROUP BY measure, region
  QUALIFY row_number() OVER (PARTITION BY measure ORDER BY metric DESC, region) <= 10
),
ends AS (
  SELECT measure, min(metric) AS low, max(metric) AS high FROM shown GROUP BY measure
)
SELECT measure, region, metric,
  len(list_filter(
    [30, 50, 70, 90], lambda step: high > low AND 100 * (metric - low) >= step * (high - low)
  ))::INTEGER AS band
FROM shown JOIN ends USING (measure)
