WITH versions AS (
  SELECT min(file_id) AS file_id, modified_at, row_number() OVER (ORDER BY modified_at) AS number
  FROM snapshot_files
  WHERE is_complete AND modified_at IS NOT NULL
  GROUP BY modified_at
),
counted AS (
  SELECT * FROM snapshot_rows
  WHERE country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
),
newest AS (
  SELECT *, modified_at::DATE - updated AS age
  FROM counted JOIN versions USING (file_id)
  WHERE number = (SELECT max(number) FROM versions)
),
pairs AS (
  SELECT file_id, age, modified_at::DATE - age::INTEGER AS day
  FROM (SELECT *, unnest(range(7)) AS age FROM versions)
  WHERE (SELECT max(modified_at)::DATE FROM versions) - day >= 7
),
factors AS (
  SELECT age,
    coalesce(sum((SELECT sum(confirmed_change) FROM newest WHERE updated = day)), 0)
    / nullif(sum((
      SELECT sum(confirmed_change) FROM counted c WHERE updated = day AND c.file_id = pairs.file_id
    )), 0) AS ratio
  FROM pairs
  GROUP BY age
)
SELECT updated, country_region, sum(confirmed_change)::BIGINT AS reported,
  coalesce(ratio, 1) AS factor, sum(confirmed_change) * coalesce(ratio, 1) AS estimate
FROM newest LEFT JOIN factors USING (age)
WHERE age BETWEEN 0 AND 6
GROUP BY updated, country_region, ratio
