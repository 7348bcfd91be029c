-- The 95% confidence band of each city's line of log PM10 on wind speed, at a hundred points.
WITH lines AS (
    SELECT city, wspd, ln(pm10_mean) AS y,
           regr_slope(y, wspd) OVER own AS slope, regr_intercept(y, wspd) OVER own AS intercept
    FROM {panel_days} WHERE isfinite(wspd) AND isfinite(pm10_mean) AND pm10_mean > 0
    WINDOW own AS (PARTITION BY city)
), fits AS (
    SELECT city, slope, intercept, count(*) AS n_days, min(wspd) AS low, max(wspd) AS high, avg(wspd) AS centre,
           var_pop(wspd) * count(*) AS sxx, sum(pow(y - intercept - slope * wspd, 2)) AS sse
    FROM lines GROUP BY ALL HAVING count(*) >= 3 AND count(DISTINCT wspd) > 1
), points AS (
    SELECT *, low + (high - low) * point_no / 99 AS x, intercept + slope * x AS fitted,
           1.96 * sqrt(sse / (n_days - 2) * (1 / n_days + pow(x - centre, 2) / sxx)) AS margin
    FROM (SELECT *, unnest(range(100))::INTEGER AS point_no FROM fits)
)
SELECT city, point_no, n_days, x, fitted, fitted - margin AS band_low, fitted + margin AS band_high FROM points
