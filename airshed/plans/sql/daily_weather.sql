-- The newest weather of the registered cities.
SELECT * EXCLUDE (issued_at) FROM {newest_weather} WHERE city IN (SELECT city FROM cities)
