SELECT * FROM reports_prior WHERE updated IS NULL OR updated < DATE '2024-03-28'
UNION ALL
SELECT * FROM reports WHERE updated >= DATE '2024-03-28'
