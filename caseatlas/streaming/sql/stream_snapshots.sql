WITH winner AS (
  SELECT file_id FROM snapshot_files
  WHERE is_complete AND modified_at IS NOT NULL AND file_id IN (SELECT file_id FROM snapshot_rows)
  ORDER BY modified_at DESC, file_id
  LIMIT 1
)
SELECT updated, country_region AS country,
  sum(deaths_change)::BIGINT AS death, sum(confirmed_change)::BIGINT AS confirmed, file_id
FROM snapshot_rows JOIN winner USING (file_id)
WHERE updated IS NOT NULL
  AND country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
GROUP BY ALL
