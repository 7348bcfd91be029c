-- A column per pollutant for each station and time.
PIVOT (FROM {valid_readings} WHERE parameter IN ('pm10', 'pm25', 'no2', 'o3', 'so2', 'co', 'bc'))
ON parameter IN ('pm10', 'pm25', 'no2', 'o3', 'so2', 'co', 'bc') USING avg(value) GROUP BY station_id, ts_utc
