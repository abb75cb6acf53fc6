WITH runs AS (
  SELECT *, row_number() OVER in_order AS number,
    coalesce(modified_at > greatest(
      TIMESTAMP '1970-01-01',
      max(modified_at) FILTER (is_complete)
        OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ), false) AS is_newer
  FROM snapshot_files
  WINDOW in_order AS (ORDER BY checked_at, file_id)
),
held AS (
  SELECT *,
    arg_max(file_id, number) FILTER (is_newer AND is_complete) OVER (ORDER BY number) AS held_id
  FROM runs
)
SELECT h.file_id,
  CASE WHEN NOT is_newer THEN 'skipped' WHEN is_complete THEN 'taken' ELSE 'failed' END AS decision,
  held_id AS held_file_id,
  count(r.id) AS held_rows,
  coalesce(sum(r.confirmed_change), 0)::BIGINT AS held_confirmed
FROM held h LEFT JOIN snapshot_rows r ON r.file_id = held_id
GROUP BY ALL
