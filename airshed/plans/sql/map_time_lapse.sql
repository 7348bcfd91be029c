-- Mean levels per quarter-degree cell and local hour.
SELECT floor(latitude * 4)::INTEGER AS cell_y, floor(longitude * 4)::INTEGER AS cell_x,
       hour(ts_local)::INTEGER AS hour, parameter,
       count(*) AS n_readings, count(DISTINCT station_id) AS n_stations, avg(value) AS value_mean
FROM {official_particulates} WHERE isfinite(latitude) AND isfinite(longitude) GROUP BY ALL
