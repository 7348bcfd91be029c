-- Level, weekend effect and weather slopes over each event's whole range.
SELECT event_id, city, count(*) AS n_days, avg(pm10_mean) AS pm10_avg,
       avg(pm10_mean) FILTER (isodow(date) <= 5) AS weekday_avg,
       avg(pm10_mean) FILTER (isodow(date) > 5) AS weekend_avg,
       max(pm10_mean) FILTER (date = event_date) AS event_day_pm10,
       CASE WHEN count(DISTINCT wspd) > 1 THEN regr_slope(pm10_mean, wspd) END AS wspd_slope,
       CASE WHEN count(DISTINCT tavg) > 1 THEN regr_slope(pm10_mean, tavg) END AS tavg_slope
FROM event_windows JOIN {joined_days} USING (city)
WHERE date BETWEEN date_from AND date_to AND pm10_mean IS NOT NULL
GROUP BY event_id, city
