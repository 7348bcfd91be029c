-- Runs of six or more successive measurements of a government sensor with one value and no silent UTC day.
WITH measured AS (
    SELECT station_id, parameter, ts_utc, value + 0 AS value FROM {official_particulates}
    QUALIFY row_number() OVER (PARTITION BY station_id, parameter, ts_utc ORDER BY received_at DESC, value DESC) = 1
), marked AS (
    SELECT *, value <> lag(value) OVER series OR ts_utc::DATE - lag(ts_utc::DATE) OVER series > 1 AS starts
    FROM measured WINDOW series AS (PARTITION BY station_id, parameter ORDER BY ts_utc)
)
SELECT station_id, parameter, value, min(ts_utc) AS first_ts, max(ts_utc) AS last_ts, count(*) AS n_readings
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY station_id, parameter ORDER BY ts_utc) AS run FROM marked)
GROUP BY station_id, parameter, value, run HAVING count(*) >= 6
