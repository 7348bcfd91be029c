-- The government's daily figures per city label and parameter.
SELECT city, date, parameter, count(*) AS n_readings,
       avg(value) AS value_mean, max(value) AS value_max, min(value) AS value_min
FROM {valid_readings} WHERE entity = 'government' AND city IS NOT NULL GROUP BY ALL
