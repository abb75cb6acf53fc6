SELECT updated AS time, country_region AS country, confirmed_change AS metric FROM reports
