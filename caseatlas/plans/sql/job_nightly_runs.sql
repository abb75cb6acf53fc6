WITH runs AS (
  SELECT *, row_number() OVER in_order AS number,
    coalesce(modified_at > greatest(
      TIMESTAMP '-infinity',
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
),
last_loads AS (
  SELECT updated, arg_max(held_id, number) AS file_id
  FROM (SELECT DISTINCT updated FROM snapshot_rows)
  JOIN held ON updated >= checked_at::DATE - 3 AND held_id IS NOT NULL
  GROUP BY updated
)
SELECT updated, country_region AS country,
  sum(deaths_change)::BIGINT AS death, sum(confirmed_change)::BIGINT AS confirmed, file_id
FROM snapshot_rows JOIN last_loads USING (updated, file_id)
WHERE country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
GROUP BY ALL
