-- Each country's yearly levels and their change.
WITH years AS (
    SELECT country_code, year(date)::INTEGER AS year, count(DISTINCT city) AS n_cities, count(*) AS n_days,
           avg(pm10_mean) AS pm10_avg, avg(pm25_mean) AS pm25_avg,
           count(*) FILTER (pm10_mean > 40 OR pm25_mean > 30) / count(*) AS dangerous_share
    FROM {stored_pollution} JOIN cities USING (city) GROUP BY 1, 2
)
SELECT y.*, y.pm10_avg - earlier.pm10_avg AS pm10_change
FROM years y LEFT JOIN years earlier ON earlier.country_code = y.country_code AND earlier.year = y.year - 1
