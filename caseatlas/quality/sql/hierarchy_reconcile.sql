WITH counted AS (
  SELECT * FROM reports WHERE updated IS NOT NULL AND confirmed_change IS NOT NULL
),
national AS (
  SELECT * FROM counted WHERE country_region <> 'Worldwide'
),
entries(updated, level, country_region, admin_region_1, own, child) AS (
  SELECT updated, 'world', NULL, NULL, confirmed_change, NULL
  FROM counted WHERE country_region = 'Worldwide'
  UNION ALL
  SELECT updated, 'world', NULL, NULL, NULL, confirmed_change
  FROM national WHERE admin_region_1 IS NULL AND admin_region_2 IS NULL
  UNION ALL
  SELECT updated, 'country', country_region, NULL, confirmed_change, NULL
  FROM national WHERE admin_region_1 IS NULL AND admin_region_2 IS NULL
  UNION ALL
  SELECT updated, 'country', country_region, NULL, NULL, confirmed_change
  FROM national WHERE (admin_region_1 IS NULL) <> (admin_region_2 IS NULL)
  UNION ALL
  SELECT updated, 'division', country_region, admin_region_1, confirmed_change, NULL
  FROM national WHERE admin_region_1 IS NOT NULL AND admin_region_2 IS NULL
  UNION ALL
  SELECT updated, 'division', country_region, admin_region_1, NULL, confirmed_change
  FROM national WHERE admin_region_1 IS NOT NULL AND admin_region_2 IS NOT NULL
)
SELECT updated, level, country_region, admin_region_1,
  sum(own)::BIGINT AS own, sum(child)::BIGINT AS children, count(child) AS child_rows,
  (sum(own) - sum(child))::BIGINT AS gap
FROM entries
GROUP BY ALL
HAVING gap IS NOT NULL
