-- Mean PM10 per city and day of the week.
SELECT city, (isodow(date) - 1)::INTEGER AS day, count(*) AS n_days, avg(pm10_mean) AS pm10_avg
FROM {panel_days} WHERE pm10_mean IS NOT NULL GROUP BY ALL
