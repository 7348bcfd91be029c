-- Each city's unbroken spells of dangerous days.
WITH dangerous AS (
    SELECT *, lag(date) OVER (PARTITION BY city ORDER BY date) IS DISTINCT FROM date - 1 AS opens
    FROM {stored_pollution} WHERE pm10_mean > 40 OR pm25_mean > 30
)
SELECT city, first_date, max(date) AS last_date, count(*)::INTEGER AS n_days,
       max(pm10_mean) AS peak_pm10, max(pm25_mean) AS peak_pm25
FROM (SELECT *, max(date) FILTER (opens) OVER (PARTITION BY city ORDER BY date) AS first_date FROM dangerous)
GROUP BY city, first_date
