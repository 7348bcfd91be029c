-- Each registered city's most populous candidate in its own country.
SELECT city, country_code, latitude, longitude, elevation, population
FROM cities JOIN {geocode_candidates} USING (city, country_code)
QUALIFY row_number() OVER (PARTITION BY city ORDER BY coalesce(population, 0) DESC, pos) = 1
