SELECT * FROM reports WHERE updated >= DATE '2024-01-01'
