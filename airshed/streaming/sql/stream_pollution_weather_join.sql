-- Daily means per city label beside that day's newest weather.
WITH means AS (
    SELECT city, date, avg(value) FILTER (parameter = 'pm10') AS pm10_mean,
           avg(value) FILTER (parameter = 'pm25') AS pm25_mean
    FROM {official_particulates} GROUP BY ALL
)
SELECT * EXCLUDE (issued_at) FROM means JOIN {newest_weather} USING (city, date)
