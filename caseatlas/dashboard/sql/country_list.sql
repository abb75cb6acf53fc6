SELECT DISTINCT country FROM country_based ORDER BY country
