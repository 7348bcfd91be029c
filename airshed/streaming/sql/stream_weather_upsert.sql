-- The feed's newest issues, and the stored days that the feed lacks.
WITH fresh AS {newest_weather}
FROM fresh UNION ALL SELECT *, NULL FROM {stored_weather} ANTI JOIN fresh USING (city, date)
