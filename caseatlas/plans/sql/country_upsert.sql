WITH fresh AS (
  SELECT updated, country_region AS country,
    sum(deaths_change)::BIGINT AS death, sum(confirmed_change)::BIGINT AS confirmed
  FROM reports
  WHERE updated IS NOT NULL AND length(country_region) <= 32
    AND country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
  GROUP BY updated, country_region
  HAVING greatest(death, confirmed) <= 2147483647
),
stored AS (
  SELECT * FROM country_based
  QUALIFY row_number() OVER (PARTITION BY updated, country ORDER BY id DESC) = 1
)
SELECT updated, country,
  coalesce(f.death, s.death)::INTEGER AS death,
  coalesce(f.confirmed, s.confirmed)::INTEGER AS confirmed,
  CASE
    WHEN s.id IS NULL THEN 'inserted'
    WHEN f.death IS NULL THEN 'kept'
    WHEN f.death = s.death AND f.confirmed = s.confirmed THEN 'unchanged'
    ELSE 'updated'
  END AS action
FROM fresh f FULL JOIN stored s USING (updated, country)
