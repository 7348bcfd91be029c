-- The registered cities ranked by yearly mean PM10.
WITH years AS (
    SELECT city, year(date)::INTEGER AS year, country_code, count(*) AS n_days, avg(pm10_mean) AS pm10_avg
    FROM {stored_pollution} JOIN cities USING (city) WHERE pm10_mean IS NOT NULL GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY year ORDER BY round(pm10_avg, 6) DESC))::INTEGER AS world_rank,
       (rank() OVER (PARTITION BY year, country_code ORDER BY round(pm10_avg, 6) DESC))::INTEGER AS country_rank
FROM years
