-- The stored days with both maxima below the spike limit.
FROM {stored_pollution} WHERE pm10_max < 500 AND pm25_max < 500
