-- Each station's spells without a silence of more than 24 hours.
WITH steps AS (
    SELECT station_id, ts_utc, count(*) AS n,
           epoch_us(ts_utc) - lag(epoch_us(ts_utc)) OVER (PARTITION BY station_id ORDER BY ts_utc) AS step_us
    FROM readings GROUP BY station_id, ts_utc
), numbered AS (
    SELECT *, sum(if(step_us > 86400000000, 1, 0)) OVER so_far AS spell
    FROM steps WINDOW so_far AS (PARTITION BY station_id ORDER BY ts_utc ROWS UNBOUNDED PRECEDING)
)
SELECT station_id, min(ts_utc) AS first_ts, max(ts_utc) AS last_ts, sum(n)::BIGINT AS n_readings
FROM numbered GROUP BY station_id, spell
