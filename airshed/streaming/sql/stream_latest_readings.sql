-- The last value received per station, parameter and time.
FROM (SELECT station_id, parameter, ts_utc, if(isnan(value), NULL, value) AS value, received_at FROM readings)
QUALIFY row_number() OVER (
    PARTITION BY station_id, parameter, ts_utc ORDER BY received_at DESC, value DESC NULLS LAST
) = 1
