-- The readings, stations and hours behind each city's day.
SELECT city, date, count(*) AS n_readings, count(DISTINCT station_id) AS n_stations,
       count(DISTINCT hour(ts_local)) AS n_hours
FROM {particulates_near_cities} WHERE entity = 'government' GROUP BY ALL
