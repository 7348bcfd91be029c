-- The registered cities' stored days, with a blend where a day has no weather of its own.
WITH weather AS (
    SELECT *, false AS is_blended FROM {stored_weather}
    UNION ALL SELECT * EXCLUDE (is_missing, n_sources), true FROM {blend_weather} WHERE is_missing AND n_sources > 0
)
SELECT p.*, w.* EXCLUDE (city, date, is_blended), month(date)::INTEGER AS month, (isodow(date) - 1)::INTEGER AS day,
       monthname(date) AS month_string, (isodow(date) > 5)::INTEGER AS is_weekend, is_blended
FROM {stored_pollution} p JOIN weather w USING (city, date) JOIN cities USING (city)
WHERE drop_spikes IS NOT TRUE OR (pm10_max < 500 AND pm25_max < 500)
