-- Each missing weather value, by the method with the lesser leave-one-out error for its city and measure.
WITH misses AS (
    SELECT city, measure, abs(line - own) AS by_line, abs(neighbours - own) AS by_neighbours
    FROM {weather_estimates} WHERE line IS NOT NULL AND neighbours IS NOT NULL AND own IS NOT NULL
), errors AS (
    SELECT city, measure, avg(if(measure = 'wdir', 180 - abs(by_line % 360 - 180), by_line)) AS line_mae,
           avg(if(measure = 'wdir', 180 - abs(by_neighbours % 360 - 180), by_neighbours)) AS neighbours_mae
    FROM misses GROUP BY city, measure
), gaps AS (
    SELECT *, CASE WHEN neighbours IS NOT NULL AND (line IS NULL OR round(line_mae - neighbours_mae, 6) > 0)
                   THEN 'neighbours' WHEN line IS NOT NULL THEN 'line' END AS method
    FROM {weather_estimates} LEFT JOIN errors USING (city, measure) WHERE own IS NULL
)
SELECT city, date, measure, if(method = 'line', line, neighbours) AS value, method, line_mae, neighbours_mae FROM gaps
