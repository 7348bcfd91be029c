-- Each registered city's daily figures from the government's readings.
SELECT city, date,
       avg(value) FILTER (parameter = 'pm10') AS pm10_mean, avg(value) FILTER (parameter = 'pm25') AS pm25_mean,
       max(value) FILTER (parameter = 'pm10') AS pm10_max, max(value) FILTER (parameter = 'pm25') AS pm25_max,
       min(value) FILTER (parameter = 'pm10') AS pm10_min, min(value) FILTER (parameter = 'pm25') AS pm25_min
FROM {particulates_near_cities}
WHERE entity = 'government'
GROUP BY city, date
