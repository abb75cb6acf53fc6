WITH versions AS (
  SELECT min(file_id) AS file_id, modified_at::DATE - 3 AS first_day,
    lead(first_day) OVER (ORDER BY modified_at) AS replaced_from
  FROM snapshot_files WHERE is_complete AND modified_at IS NOT NULL
  GROUP BY modified_at
),
held AS (
  SELECT 'snapshot' AS store, updated, confirmed_change
  FROM snapshot_rows JOIN versions USING (file_id) WHERE replaced_from IS NULL
  UNION ALL
  SELECT 'daily', updated, confirmed_change
  FROM snapshot_rows JOIN versions USING (file_id)
  WHERE updated >= first_day AND (replaced_from IS NULL OR updated < replaced_from)
    AND country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
)
SELECT store, updated, count(*) AS row_count,
  coalesce(sum(confirmed_change), 0)::BIGINT AS confirmed, count(*) AS rows_on_disk
FROM held GROUP BY ALL
