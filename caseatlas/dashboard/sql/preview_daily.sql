SELECT * REPLACE (
  if(NOT isnan(latitude), latitude, 0) AS latitude,
  if(NOT isnan(longitude), longitude, 0) AS longitude,
  coalesce(confirmed_total, 0) AS confirmed_total,
  coalesce(deaths_total, 0) AS deaths_total,
  coalesce(recovered_change, 0) AS recovered_change
)
FROM reports
WHERE country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
ORDER BY id
LIMIT 100
