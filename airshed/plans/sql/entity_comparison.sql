-- Other providers' daily means against the government's.
WITH means AS (
    SELECT city, date, parameter, entity, avg(value) AS mean, max(value) AS peak
    FROM {valid_readings} WHERE parameter IN ('pm10', 'pm25') GROUP BY ALL
)
SELECT city, parameter, e.entity, count(*) AS n_days, avg(e.mean) AS entity_avg, avg(g.mean) AS government_avg,
       avg(abs(e.mean - g.mean)) AS mean_abs_diff, count(*) FILTER (e.peak >= 500) AS spike_days
FROM means e JOIN means g USING (city, date, parameter)
WHERE g.entity = 'government' AND e.entity <> 'government'
GROUP BY ALL
