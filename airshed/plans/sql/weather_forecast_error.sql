-- The last forecasts one and two days ahead against the last observation.
WITH latest AS (
    SELECT *, greatest(time - make_timestamp(epoch_us(issued_at))::DATE, 0)::INTEGER AS lead_days
    FROM weather_feed
    QUALIFY row_number() OVER (PARTITION BY city, time, lead_days ORDER BY issued_at DESC) = 1
), figures AS (
    FROM (UNPIVOT latest ON wspd, wpgt, tavg, prcp INTO NAME measure VALUE figure) WHERE NOT isnan(figure)
)
SELECT city, told.lead_days, measure, count(*) AS n_days,
       avg(told.figure - seen.figure) AS bias, avg(abs(told.figure - seen.figure)) AS mean_abs_error
FROM figures told JOIN figures seen USING (city, time, measure)
WHERE told.lead_days IN (1, 2) AND seen.lead_days = 0
GROUP BY ALL
