-- Pollution, weather and calendar features of the registered cities.
SELECT p.* EXCLUDE (origin), w.* EXCLUDE (city, date, origin), month(date)::INTEGER AS month,
       (isodow(date) - 1)::INTEGER AS day, monthname(date) AS month_string, (isodow(date) > 5)::INTEGER AS is_weekend
FROM {known_pollution} p JOIN {known_weather} w USING (city, date) JOIN cities USING (city)
WHERE drop_spikes IS NOT TRUE OR (pm10_max < 500 AND pm25_max < 500)
