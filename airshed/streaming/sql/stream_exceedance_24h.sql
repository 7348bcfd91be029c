-- The hourly sliding 24-hour windows whose mean is dangerous.
WITH spread AS (
    SELECT city, parameter, value, floor(epoch(ts_utc) / 3600) + unnest(range(1, 25)) AS end_hour
    FROM {official_particulates} WHERE city IS NOT NULL
)
SELECT city, to_timestamp(end_hour * 3600) AS window_end, count(*) AS n_readings,
       avg(value) FILTER (parameter = 'pm10') AS pm10_mean, avg(value) FILTER (parameter = 'pm25') AS pm25_mean
FROM spread GROUP BY city, end_hour HAVING round(pm10_mean, 6) > 40 OR round(pm25_mean, 6) > 30
