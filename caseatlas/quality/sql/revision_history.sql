WITH versions AS (
  SELECT min(file_id) AS file_id, modified_at, row_number() OVER (ORDER BY modified_at) AS number
  FROM snapshot_files
  WHERE is_complete AND modified_at IS NOT NULL
  GROUP BY modified_at
),
figures AS (
  SELECT number, updated, country_region, admin_region_1, admin_region_2,
    sum(deaths_change)::BIGINT AS death, sum(confirmed_change)::BIGINT AS confirmed
  FROM snapshot_rows JOIN versions USING (file_id)
  WHERE updated IS NOT NULL
    AND country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
  GROUP BY ALL
),
islands AS (
  SELECT *, number - row_number() OVER (
    PARTITION BY updated, country_region, admin_region_1, admin_region_2, confirmed, death
    ORDER BY number
  ) AS island
  FROM figures
),
runs AS (
  SELECT * EXCLUDE (number), min(number) AS first_number, max(number) AS last_number
  FROM islands
  GROUP BY ALL
)
SELECT updated, country_region, admin_region_1, admin_region_2,
  a.modified_at AS valid_from, b.modified_at AS valid_to, confirmed, death
FROM runs
JOIN versions a ON a.number = first_number
LEFT JOIN versions b ON b.number = last_number + 1
