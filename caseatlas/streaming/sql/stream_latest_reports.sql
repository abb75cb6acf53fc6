SELECT updated, country_region, admin_region_1, admin_region_2, id, confirmed_change, deaths_change
FROM reports
WHERE updated IS NOT NULL AND country_region <> 'Worldwide'
QUALIFY row_number() OVER (
  PARTITION BY updated, country_region, admin_region_1, admin_region_2
  ORDER BY load_time DESC NULLS LAST, id DESC
) = 1
