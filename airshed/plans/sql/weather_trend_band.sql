-- The 95% confidence band of each city's PM10 line at a hundred points.
WITH lines AS (
    SELECT *, regr_slope(pm10_mean, x) OVER pair AS slope, regr_intercept(pm10_mean, x) OVER pair AS intercept
    FROM (UNPIVOT {panel_days} ON wspd, tavg INTO NAME predictor VALUE x)
    WHERE pm10_mean IS NOT NULL
    WINDOW pair AS (PARTITION BY city, predictor)
), fits AS (
    SELECT city, predictor, slope, intercept, count(*) AS n, min(x) AS low, max(x) AS high, avg(x) AS centre,
           var_pop(x) * count(*) AS sxx, sum(pow(pm10_mean - intercept - slope * x, 2)) AS sse
    FROM lines GROUP BY ALL HAVING count(*) >= 3 AND count(DISTINCT x) > 1
), points AS (
    SELECT *, low + (high - low) * point_no / 99 AS x, intercept + slope * x AS fitted,
           1.96 * sqrt(sse / (n - 2) * (1 / n + pow(x - centre, 2) / sxx)) AS margin
    FROM (SELECT *, unnest(range(100))::INTEGER AS point_no FROM fits)
)
SELECT city, predictor, point_no, x, fitted, fitted - margin AS band_low, fitted + margin AS band_high FROM points
