WITH snapshots AS (
  SELECT *
  FROM (VALUES ('current'), ('prior')) AS names(snapshot)
  LEFT JOIN (
    SELECT 'current' AS snapshot, * FROM reports UNION ALL SELECT 'prior', * FROM reports_prior
  ) USING (snapshot)
)
SELECT snapshot, 'updated' AS column_name, count(id) AS row_count,
  count(id) - count(updated) AS missing, count(DISTINCT updated) AS distinct_values,
  count(*) FILTER (updated > DATE '2024-03-31') AS suspect
FROM snapshots GROUP BY snapshot
UNION ALL
SELECT snapshot, 'country_region', count(id), count(id) - count(country_region),
  count(DISTINCT country_region),
  count(*) FILTER (country_region = '' OR country_region LIKE ' %' OR country_region LIKE '% ')
FROM snapshots GROUP BY snapshot
UNION ALL
SELECT snapshot, 'admin_region_1', count(id), count(id) - count(admin_region_1),
  count(DISTINCT admin_region_1),
  count(*) FILTER (admin_region_1 = '' OR admin_region_1 LIKE ' %' OR admin_region_1 LIKE '% ')
FROM snapshots GROUP BY snapshot
UNION ALL
SELECT snapshot, 'admin_region_2', count(id), count(id) - count(admin_region_2),
  count(DISTINCT admin_region_2),
  count(*) FILTER (admin_region_2 = '' OR admin_region_2 LIKE ' %' OR admin_region_2 LIKE '% ')
FROM snapshots GROUP BY snapshot
UNION ALL
SELECT snapshot, 'latitude', count(id), count(id) - count(if(isnan(latitude), NULL, latitude)),
  count(DISTINCT if(isnan(latitude), NULL, latitude)),
  count(*) FILTER (NOT isnan(latitude) AND abs(latitude) > 90)
FROM snapshots GROUP BY snapshot
UNION ALL
SELECT snapshot, 'longitude', count(id), count(id) - count(if(isnan(longitude), NULL, longitude)),
  count(DISTINCT if(isnan(longitude), NULL, longitude)),
  count(*) FILTER (NOT isnan(longitude) AND abs(longitude) > 180)
FROM snapshots GROUP BY snapshot
UNION ALL
SELECT snapshot, 'confirmed_change', count(id), count(id) - count(confirmed_change),
  count(DISTINCT confirmed_change),
  count(*) FILTER (confirmed_change < 0)
FROM snapshots GROUP BY snapshot
UNION ALL
SELECT snapshot, 'deaths_change', count(id), count(id) - count(deaths_change),
  count(DISTINCT deaths_change),
  count(*) FILTER (deaths_change < 0)
FROM snapshots GROUP BY snapshot
