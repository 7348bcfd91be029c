-- Each placed city's nearby stations and the first time that one of them reported.
SELECT c.city, count(station_id) AS n_stations, make_timestamp(epoch_us(min(first_updated))) AS first_available
FROM {city_centres} c
LEFT JOIN {stations_within_radius} near ON near.city = c.city
LEFT JOIN stations USING (station_id)
WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL
GROUP BY c.city
