WITH days AS (
  SELECT region, updated, sum(confirmed) AS confirmed, sum(death) AS death
  FROM regional_based
  GROUP BY ALL
),
regions AS (
  SELECT region, sum(death)::BIGINT AS deaths
  FROM days
  WHERE updated BETWEEN DATE '2024-01-22' AND DATE '2024-03-31'
  GROUP BY region
  HAVING deaths >= 100
),
sums AS (
  SELECT a.region, lag_days,
    sum(a.confirmed * coalesce(b.death, 0))::DOUBLE AS xy,
    sum(a.confirmed * a.confirmed)::DOUBLE AS xx
  FROM (SELECT *, unnest(range(22))::INTEGER AS lag_days FROM days) a
  LEFT JOIN days b ON b.region = a.region AND b.updated = a.updated + lag_days
  WHERE a.updated + lag_days BETWEEN DATE '2024-01-22' AND DATE '2024-03-31'
  GROUP BY ALL
)
SELECT region, deaths, lag_days, xy / xx AS rate
FROM sums JOIN regions USING (region)
WHERE xx > 0
QUALIFY row_number() OVER (PARTITION BY region ORDER BY xy * xy / xx DESC, lag_days) = 1
