WITH days AS (
  SELECT country_region, admin_region_1, admin_region_2, updated, latitude, longitude
  FROM reports
  WHERE updated IS NOT NULL AND country_region IS NOT NULL
    AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT isnan(latitude + longitude)
  QUALIFY row_number() OVER (
    PARTITION BY updated, country_region, admin_region_1, admin_region_2 ORDER BY id DESC
  ) = 1
),
islands AS (
  SELECT *,
    row_number() OVER (PARTITION BY country_region, admin_region_1, admin_region_2 ORDER BY updated)
    - row_number() OVER (
      PARTITION BY country_region, admin_region_1, admin_region_2, latitude, longitude
      ORDER BY updated
    ) AS island
  FROM days
),
stays AS (
  SELECT * EXCLUDE (updated), min(updated) AS valid_from, count(*) AS days_seen
  FROM islands
  GROUP BY ALL
)
SELECT country_region, admin_region_1, admin_region_2, valid_from,
  lead(valid_from) OVER (
    PARTITION BY country_region, admin_region_1, admin_region_2 ORDER BY valid_from
  ) AS valid_to,
  latitude, longitude, days_seen
FROM stays
