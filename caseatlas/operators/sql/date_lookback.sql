SELECT * FROM reports WHERE updated >= DATE '2024-03-31' - 3
