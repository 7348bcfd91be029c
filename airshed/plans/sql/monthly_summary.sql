-- Both stores by city and calendar month.
SELECT city, date_trunc('month', date)::DATE AS month_start,
       count(*) FILTER (kind = 'pollution') AS pollution_days, count(*) FILTER (kind = 'weather') AS weather_days,
       avg(pm10_mean) AS pm10_avg, avg(pm25_mean) AS pm25_avg, max(pm10_max) AS pm10_max, max(pm25_max) AS pm25_max,
       min(pm10_min) AS pm10_min, min(pm25_min) AS pm25_min, avg(tavg) AS tavg_avg, avg(wspd) AS wspd_avg
FROM {csv_store_round_trip} GROUP BY 1, 2
