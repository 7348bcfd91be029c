-- Mean PM10 per city on weekends and on working days.
SELECT city, (isodow(date) > 5)::INTEGER AS is_weekend, count(*) AS n_days, avg(pm10_mean) AS pm10_avg
FROM {panel_days} WHERE pm10_mean IS NOT NULL GROUP BY ALL
