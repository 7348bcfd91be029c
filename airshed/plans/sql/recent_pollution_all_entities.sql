-- Daily figures from every provider over the default look-back.
SELECT city, date,
       avg(value) FILTER (parameter = 'pm10') AS pm10_mean, avg(value) FILTER (parameter = 'pm25') AS pm25_mean,
       max(value) FILTER (parameter = 'pm10') AS pm10_max, max(value) FILTER (parameter = 'pm25') AS pm25_max,
       min(value) FILTER (parameter = 'pm10') AS pm10_min, min(value) FILTER (parameter = 'pm25') AS pm25_min
FROM {particulates_near_cities}
WHERE date BETWEEN DATE '2025-01-30' - 30 AND DATE '2025-01-30'
GROUP BY city, date
