SELECT view_id, range_from,
  CASE WHEN regexp_full_match(range_from, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND range_from >= '0001'
    THEN try_cast(range_from AS DATE)
  END AS day,
  day::VARCHAR AS day_text
FROM dashboard_views
