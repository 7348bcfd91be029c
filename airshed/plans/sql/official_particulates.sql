-- The government's valid PM10 and PM2.5 readings.
FROM {valid_readings} WHERE entity = 'government' AND parameter IN ('pm10', 'pm25')
