-- The newest three years of each city's population in millions.
SELECT city, f.year::VARCHAR AS year, figure / 1000000 AS population_millions
FROM cities JOIN {place_figures} f ON metric = 'population' AND place = population_place
QUALIFY rank() OVER (PARTITION BY city ORDER BY f.year DESC) <= 3
