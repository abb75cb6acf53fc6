SELECT updated,
  CASE
    WHEN updated IS NULL THEN 'no_date'
    WHEN updated < DATE '2024-01-01' THEN 'before_start'
    WHEN country_region IS NULL THEN 'no_country'
    WHEN country_region = 'Worldwide' THEN 'total_row'
    WHEN confirmed_change IS NULL OR deaths_change IS NULL THEN 'null_change'
    WHEN confirmed_change < 0 OR deaths_change < 0 THEN 'negative_change'
    ELSE 'kept'
  END AS outcome,
  count(*) AS row_count,
  coalesce(sum(confirmed_change), 0)::BIGINT AS confirmed,
  coalesce(sum(deaths_change), 0)::BIGINT AS death,
  count(*) FILTER (coalesce(isnan(latitude) OR isnan(longitude), true)) AS no_position
FROM reports
GROUP BY ALL
