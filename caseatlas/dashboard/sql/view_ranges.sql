WITH bounds AS (
  SELECT DISTINCT view_id, country, side,
    CASE
      WHEN bound = 'now' THEN viewed_at
      WHEN regexp_full_match(bound, 'now-[0-9]{1,4}d')
        THEN viewed_at - to_days(try_cast(regexp_extract(bound, '[0-9]+') AS INTEGER))
      WHEN regexp_full_match(bound, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND bound >= '0001'
        THEN try_cast(bound AS TIMESTAMP)
    END AS moment
  FROM (
    SELECT *, 'from' AS side, coalesce(range_from, 'now-7d') AS bound FROM dashboard_views
    UNION ALL
    SELECT *, 'to', coalesce(range_to, 'now') FROM dashboard_views
  )
),
ranges AS (
  SELECT f.view_id, f.country,
    (f.moment - INTERVAL 1 MICROSECOND)::DATE + 1 AS first_day, t.moment::DATE AS last_day
  FROM bounds f JOIN bounds t ON f.view_id = t.view_id AND f.side = 'from' AND t.side = 'to'
)
SELECT view_id,
  CASE
    WHEN first_day IS NULL OR last_day IS NULL THEN 'malformed'
    WHEN first_day > last_day THEN 'empty'
    ELSE 'ok'
  END AS status,
  CASE status WHEN 'ok' THEN first_day END AS first_day,
  CASE status WHEN 'ok' THEN last_day END AS last_day,
  CASE status WHEN 'ok' THEN first_day::VARCHAR || '/' || last_day::VARCHAR END AS label
FROM ranges
