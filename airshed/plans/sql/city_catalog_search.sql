-- The first hundred city labels of the default country and prefix.
SELECT (row_number() OVER (ORDER BY city))::INTEGER AS position, city
FROM (SELECT DISTINCT city FROM readings WHERE country_code = 'XA' AND starts_with(city, 'M'))
ORDER BY city LIMIT 100
