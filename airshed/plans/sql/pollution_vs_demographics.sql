-- Each registered city's yearly pollution beside that year's demographic figures.
WITH figures AS {place_figures}, years AS (
    SELECT city, year(date)::INTEGER AS year, count(*) AS n_days,
           avg(pm10_mean) AS pm10_avg, avg(pm25_mean) AS pm25_avg
    FROM {stored_pollution} GROUP BY ALL
)
SELECT y.*, p.figure AS population, g.figure AS gdp_per_head, d.figure AS density
FROM years y JOIN cities USING (city)
LEFT JOIN figures p ON p.metric = 'population' AND p.place = population_place AND p.year = y.year
LEFT JOIN figures g ON g.metric = 'gdp_per_head' AND g.place = country_place AND g.year = y.year
LEFT JOIN figures d ON d.metric = 'density' AND d.place = country_place AND d.year = y.year
