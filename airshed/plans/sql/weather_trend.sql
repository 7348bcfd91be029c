-- Each city's least-squares lines of PM10 on the weather.
WITH panel AS {panel_days}, pairs AS (
    SELECT city, 'pm10_wspd' AS relation, wspd AS x, pm10_mean AS y FROM panel
    UNION ALL SELECT city, 'pm10_tavg', tavg, pm10_mean FROM panel
    UNION ALL SELECT city, 'log_pm10_wspd', wspd, ln(pm10_mean) FROM panel WHERE pm10_mean > 0
)
SELECT city, relation, count(*) AS n_days,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept
FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY city, relation
