-- The joined days, screened for spikes in the cities that are marked for it.
FROM {joined_days}
WHERE city NOT IN (SELECT city FROM cities WHERE drop_spikes) OR (pm10_max < 500 AND pm25_max < 500)
