-- The daily means averaged over the last 30 calendar days.
WITH days AS {stored_pollution}
SELECT d.city, d.date, count(e.pm10_mean) AS pm10_days, avg(e.pm10_mean) AS pm10_ma30,
       count(e.pm25_mean) AS pm25_days, avg(e.pm25_mean) AS pm25_ma30
FROM days d JOIN days e ON e.city = d.city AND e.date BETWEEN d.date - 29 AND d.date
GROUP BY d.city, d.date
