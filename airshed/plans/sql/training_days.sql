-- The joined days with all twelve measures, and their label.
SELECT *, (pm10_mean > 40 OR pm25_mean > 30)::INTEGER AS is_pollution
FROM {joined_days} WHERE COLUMNS(*) IS NOT NULL
