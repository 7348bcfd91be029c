-- The newest three years of population density of each city's country.
SELECT city, f.year::VARCHAR AS year, figure AS density
FROM cities JOIN {place_figures} f ON metric = 'density' AND place = country_place
QUALIFY rank() OVER (PARTITION BY city ORDER BY f.year DESC) <= 3
