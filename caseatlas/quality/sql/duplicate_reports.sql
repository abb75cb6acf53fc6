WITH counted AS (
  SELECT *, row_number() OVER (
    PARTITION BY updated, country_region, admin_region_1, admin_region_2
    ORDER BY load_time DESC NULLS LAST, id DESC
  ) AS recency
  FROM reports
  WHERE updated IS NOT NULL
    AND country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
)
SELECT updated, country_region, admin_region_1, admin_region_2,
  count(*) AS row_count, count(DISTINCT id) AS records,
  count(DISTINCT (confirmed_change, deaths_change)) > 1 AS conflicting,
  max(id) FILTER (recency = 1) AS latest_id,
  sum(confirmed_change) FILTER (recency > 1)::BIGINT AS excess_confirmed
FROM counted
GROUP BY ALL
HAVING count(*) > 1
