-- The days that both stores hold.
FROM {stored_pollution} JOIN {stored_weather} USING (city, date)
