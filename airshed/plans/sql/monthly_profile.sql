-- Mean PM10 per city and month of the year.
SELECT city, month(date)::INTEGER AS month, monthname(date) AS month_string,
       count(*) AS n_days, avg(pm10_mean) AS pm10_avg
FROM {panel_days} WHERE pm10_mean IS NOT NULL GROUP BY ALL
