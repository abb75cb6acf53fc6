SELECT updated, country_region, admin_region_1, admin_region_2, latitude, longitude,
  confirmed_change::BIGINT AS confirmed_change, deaths_change::BIGINT AS deaths_change
FROM reports
