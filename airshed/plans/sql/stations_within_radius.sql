-- The stations within 10 km of each city centre.
WITH distances AS (
    SELECT c.city, station_id, 2 * 6371 * asin(sqrt(least(1,
               pow(sin(radians(s.latitude - c.latitude) / 2), 2) + cos(radians(s.latitude))
               * cos(radians(c.latitude)) * pow(sin(radians(s.longitude - c.longitude) / 2), 2)
           ))) AS distance_km
    FROM (FROM stations WHERE isfinite(latitude) AND isfinite(longitude)) s
    JOIN {city_centres} c ON s.latitude BETWEEN c.latitude - 0.1 AND c.latitude + 0.1
    WHERE c.longitude IS NOT NULL
)
SELECT *, distance_km <= 5 AS within_5km FROM distances WHERE distance_km <= 10
