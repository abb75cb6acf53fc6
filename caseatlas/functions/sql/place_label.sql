SELECT DISTINCT country_region, admin_region_1, admin_region_2,
  country_region || coalesce(', ' || admin_region_1, '') || coalesce(', ' || admin_region_2, '')
    AS region
FROM reports
