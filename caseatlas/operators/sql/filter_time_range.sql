SELECT * FROM regional_based WHERE updated BETWEEN DATE '2024-03-25' AND DATE '2024-03-31'
