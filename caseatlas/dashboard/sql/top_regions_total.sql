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
)
SELECT measure, sum(metric)::BIGINT AS total
FROM (VALUES ('confirmed'), ('death')) AS measures(measure) LEFT JOIN shown USING (measure)
GROUP BY measure
