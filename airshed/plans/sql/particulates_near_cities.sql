-- Every provider's valid particulate readings, once for each city centre within 5 km.
SELECT c.city, r.* EXCLUDE (city)
FROM (FROM {valid_readings} WHERE isfinite(latitude) AND isfinite(longitude)) r
JOIN {city_centres} c ON r.latitude BETWEEN c.latitude - 0.1 AND c.latitude + 0.1
WHERE parameter IN ('pm10', 'pm25') AND c.longitude IS NOT NULL AND 2 * 6371 * asin(sqrt(least(1,
    pow(sin(radians(r.latitude - c.latitude) / 2), 2) + cos(radians(r.latitude))
    * cos(radians(c.latitude)) * pow(sin(radians(r.longitude - c.longitude) / 2), 2)
))) <= 5
