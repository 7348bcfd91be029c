-- Each city's exact daily percentiles per particulate.
SELECT city, date, parameter, count(*) AS n_readings,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.95) AS p95
FROM {particulates_near_cities} WHERE entity = 'government' GROUP BY ALL
