SELECT * FROM reports WHERE country_region <> 'Worldwide'
