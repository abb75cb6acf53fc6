WITH dated AS (
  SELECT DISTINCT id, updated, country_region, admin_region_1, admin_region_2, latitude, longitude,
    (abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT isnan(latitude + longitude)) IS TRUE
      AS usable
  FROM reports
  WHERE updated IS NOT NULL AND country_region IS NOT NULL
),
lookups AS (
  SELECT id, updated, 1 AS preference, 'place' AS origin,
    country_region, admin_region_1, admin_region_2
  FROM dated WHERE NOT usable
  UNION ALL
  SELECT id, updated, 2, 'division', country_region, admin_region_1, NULL
  FROM dated WHERE NOT usable AND admin_region_1 IS NOT NULL AND admin_region_2 IS NOT NULL
  UNION ALL
  SELECT id, updated, 3, 'country', country_region, NULL, NULL
  FROM dated WHERE NOT usable
),
donors AS (
  SELECT a.id, origin, b.latitude, b.longitude
  FROM lookups a JOIN dated b
  ON b.usable AND b.updated <= a.updated AND a.country_region = b.country_region
    AND a.admin_region_1 IS NOT DISTINCT FROM b.admin_region_1
    AND a.admin_region_2 IS NOT DISTINCT FROM b.admin_region_2
  QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY preference, b.updated DESC, b.id DESC) = 1
)
SELECT id, coalesce(origin, 'none') AS origin, donors.latitude, donors.longitude
FROM dated LEFT JOIN donors USING (id)
WHERE NOT usable
