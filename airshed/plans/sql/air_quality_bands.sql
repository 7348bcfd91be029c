-- Each city's days per year and band.
WITH counted AS (
    SELECT city, year(date)::INTEGER AS year,
           CASE WHEN pm10_mean > 100 OR pm25_mean > 70 THEN 'very_high'
                WHEN pm10_mean > 75 OR pm25_mean > 53 THEN 'high'
                WHEN pm10_mean > 50 OR pm25_mean > 35 THEN 'moderate'
                ELSE 'low' END AS band,
           count(*) AS n_days
    FROM {stored_pollution} WHERE coalesce(pm10_mean, pm25_mean) IS NOT NULL GROUP BY ALL
)
SELECT *, n_days / sum(n_days) OVER (PARTITION BY city, year) AS share FROM counted
