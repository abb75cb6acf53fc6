WITH totals AS (
  SELECT date_trunc('week', updated)::DATE AS week, region, latitude, longitude,
    sum(confirmed) AS metric
  FROM regional_based
  GROUP BY ALL
),
bands AS (
  SELECT *, len(list_filter([100, 1000, 5000, 10000], lambda t: metric >= t))::INTEGER AS band
  FROM totals
),
moves AS (
  SELECT week, coalesce(earlier.band, -1) AS from_band, coalesce(bands.band, -1) AS to_band
  FROM bands FULL JOIN (SELECT * REPLACE (week + 7 AS week) FROM bands) AS earlier
    USING (week, region, latitude, longitude)
)
SELECT *, count(*) AS points
FROM moves
WHERE week IN (SELECT week FROM totals)
GROUP BY ALL
