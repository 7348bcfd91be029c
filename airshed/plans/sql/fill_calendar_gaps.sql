-- The stored weather with a row for every day between each city's first and last.
WITH calendar AS (
    SELECT city, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM weather_store GROUP BY city
)
SELECT *, w.city IS NULL AS is_gap FROM calendar LEFT JOIN {stored_weather} w USING (city, date)
