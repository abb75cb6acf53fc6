WITH totals AS (
  SELECT region, sum(confirmed)::BIGINT AS confirmed,
    min(sum(confirmed)) OVER () AS low, max(sum(confirmed)) OVER () AS high
  FROM regional_based
  GROUP BY region
)
SELECT region, confirmed,
  len(list_filter(
    [30, 50, 70, 90], lambda step: high > low AND 100 * (confirmed - low) >= step * (high - low)
  ))::INTEGER AS band
FROM totals
