WITH versions AS (
  SELECT min(file_id) AS file_id, modified_at, row_number() OVER (ORDER BY modified_at) AS number
  FROM snapshot_files
  WHERE is_complete AND modified_at IS NOT NULL
  GROUP BY modified_at
),
figures AS (
  SELECT number, updated, country_region, admin_region_1, admin_region_2,
    sum(confirmed_change) AS confirmed
  FROM snapshot_rows JOIN versions USING (file_id)
  WHERE updated IS NOT NULL
    AND country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
  GROUP BY ALL
),
steps AS (
  SELECT coalesce(b.number, a.number + 1) AS number, coalesce(a.updated, b.updated) AS updated,
    abs(coalesce(b.confirmed, 0) - coalesce(a.confirmed, 0)) AS moved
  FROM figures a FULL JOIN figures b
  ON b.number = a.number + 1 AND a.updated = b.updated AND a.country_region = b.country_region
    AND a.admin_region_1 IS NOT DISTINCT FROM b.admin_region_1
    AND a.admin_region_2 IS NOT DISTINCT FROM b.admin_region_2
),
ages AS (
  SELECT (modified_at::DATE - updated)::INTEGER AS age_days,
    count(*) AS changes, sum(moved)::BIGINT AS cases_moved
  FROM steps JOIN versions USING (number)
  WHERE number > 1 AND moved > 0
  GROUP BY ALL
)
SELECT *, sum(changes) OVER (ORDER BY age_days) / sum(changes) OVER () AS covered
FROM ages
