SELECT * FROM reports WHERE updated = DATE '2024-02-29'
