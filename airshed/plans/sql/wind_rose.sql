-- Mean PM10 per city and compass sector of the wind.
WITH days AS (
    SELECT *, avg(pm10_mean) OVER (PARTITION BY city) AS overall
    FROM {panel_days} WHERE isfinite(wdir) AND pm10_mean IS NOT NULL
)
SELECT city, ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][(floor(wdir / 45 + 0.5)::INTEGER & 7) + 1] AS wind_from,
       count(*) AS n_days, count(*) FILTER (pm10_mean > 40 OR pm25_mean > 30) AS dangerous_days,
       avg(pm10_mean) AS pm10_avg, avg(pm10_mean) / nullif(max(overall), 0) AS pm10_ratio
FROM days GROUP BY 1, 2
