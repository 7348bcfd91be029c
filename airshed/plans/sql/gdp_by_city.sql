-- The newest three years of GDP per head of each city's country.
SELECT city, f.year::VARCHAR AS year, figure AS gdp_per_head
FROM cities JOIN {place_figures} f ON metric = 'gdp_per_head' AND place = country_place
QUALIFY rank() OVER (PARTITION BY city ORDER BY f.year DESC) <= 3
