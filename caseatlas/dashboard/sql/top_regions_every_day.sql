WITH totals AS (
  SELECT as_of, region, sum(confirmed)::BIGINT AS metric
  FROM (SELECT DISTINCT updated AS as_of FROM regional_based)
  JOIN regional_based ON updated BETWEEN as_of - 6 AND as_of
  GROUP BY ALL
),
ranked AS (
  SELECT as_of,
    row_number() OVER (PARTITION BY as_of ORDER BY metric DESC, region)::INTEGER AS rank,
    region, metric
  FROM totals
  QUALIFY rank <= 10
)
SELECT a.*, b.rank AS previous_rank
FROM ranked a LEFT JOIN ranked b ON b.region = a.region AND b.as_of = a.as_of - 1
