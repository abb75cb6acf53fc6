SELECT * FROM reports WHERE confirmed_change >= 0 AND deaths_change >= 0
