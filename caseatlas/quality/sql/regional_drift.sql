WITH source AS (
  SELECT updated, concat_ws(', ', country_region, admin_region_1, admin_region_2) AS region,
    sum(deaths_change)::BIGINT AS death, sum(confirmed_change)::BIGINT AS confirmed
  FROM reports
  WHERE updated IS NOT NULL
    AND country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
  GROUP BY ALL
),
stored AS (
  SELECT updated, region, sum(death) AS death, sum(confirmed) AS confirmed
  FROM regional_based
  GROUP BY ALL
)
SELECT updated,
  count(*) FILTER (a.confirmed = b.confirmed AND a.death = b.death) AS matching,
  count(*) FILTER (a.confirmed <> b.confirmed OR a.death <> b.death) AS differing,
  count(*) FILTER (b.confirmed IS NULL) AS source_only,
  count(*) FILTER (a.confirmed IS NULL) AS stored_only,
  (coalesce(sum(a.confirmed), 0) - coalesce(sum(b.confirmed), 0))::BIGINT AS confirmed_gap,
  (coalesce(sum(a.death), 0) - coalesce(sum(b.death), 0))::BIGINT AS death_gap
FROM source a FULL JOIN stored b USING (updated, region)
GROUP BY updated
