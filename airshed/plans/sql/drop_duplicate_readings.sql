-- One row per set of readings that differ only in arrival.
SELECT * EXCLUDE (received_at), min(received_at) AS first_received, count(*) AS copies
FROM (
    SELECT * REPLACE (if(isnan(latitude), NULL, latitude) AS latitude,
                      if(isnan(longitude), NULL, longitude) AS longitude,
                      if(isnan(value), NULL, value) AS value)
    FROM readings
)
GROUP BY ALL
