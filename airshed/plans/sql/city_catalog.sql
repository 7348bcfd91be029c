-- Stations, volume and period per country and city label.
SELECT country_code, city, count(DISTINCT station_id) AS n_stations, count(*) AS n_readings,
       min(ts_local)::DATE AS first_date, max(ts_local)::DATE AS last_date
FROM readings WHERE city IS NOT NULL GROUP BY ALL
