-- Each local hour's mean against the mean of its day.
WITH counted AS (
    SELECT city, parameter, date, hour(ts_local)::INTEGER AS hour, value
    FROM {particulates_near_cities} WHERE entity = 'government'
), days AS (
    SELECT city, parameter, date, avg(value) AS day_mean FROM counted GROUP BY ALL HAVING count(DISTINCT hour) > 1
), hours AS (
    SELECT city, parameter, date, hour, if(parameter = 'pm10', 40, 30) AS danger, avg(value) AS hour_mean
    FROM counted GROUP BY ALL
)
SELECT city, parameter, hour, count(*) AS n_days,
       avg(hour_mean - day_mean) AS bias, avg(abs(hour_mean - day_mean)) AS mae,
       count(*) FILTER (round(day_mean, 6) > danger AND round(hour_mean, 6) <= danger) AS misses,
       count(*) FILTER (round(day_mean, 6) <= danger AND round(hour_mean, 6) > danger) AS false_alarms
FROM hours JOIN days USING (city, parameter, date) GROUP BY ALL
