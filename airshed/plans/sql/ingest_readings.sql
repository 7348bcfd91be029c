-- Every reading with the first check that it fails.
SELECT station_id, parameter, ts_utc, ts_local::DATE AS date, if(isnan(value), NULL, value) AS value,
       CASE WHEN parameter NOT IN ('pm10', 'pm25') THEN 'other_parameter'
            WHEN value IS NULL OR NOT isfinite(value) THEN 'no_value'
            WHEN value < 0 THEN 'negative'
            WHEN entity IS DISTINCT FROM 'government' THEN 'not_government'
            WHEN abs(latitude) <= 90 AND abs(longitude) <= 180 THEN 'accepted'
            ELSE 'no_position' END AS status
FROM readings
