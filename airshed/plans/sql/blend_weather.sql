-- Each placed city's stored days, blended from its four nearest neighbours by inverse distance.
WITH placed AS (
    SELECT city, radians(latitude) AS north, radians(longitude) AS east FROM {city_centres}
    WHERE isfinite(latitude) AND isfinite(longitude)
), links AS (
    SELECT c.city, s.city AS source, 2 * 6371 * asin(sqrt(least(1,
               pow(sin((c.north - s.north) / 2), 2) + cos(c.north) * cos(s.north) * pow(sin((c.east - s.east) / 2), 2)
           ))) AS km, 1 / greatest(km, 1) AS weight
    FROM placed c JOIN placed s ON c.city <> s.city WHERE s.city IN (SELECT city FROM weather_store)
    QUALIFY row_number() OVER (PARTITION BY c.city ORDER BY round(km, 6), s.city) <= 4
), lent AS (
    SELECT city AS source, date,
           if(isfinite(COLUMNS(* EXCLUDE (city, date))), COLUMNS(* EXCLUDE (city, date)), NULL) AS "\0"
    FROM weather_store
), means AS (
    SELECT city, date, count(*)::INTEGER AS n_sources,
           weighted_avg(tavg, weight) AS tavg, weighted_avg(prcp, weight) AS prcp,
           weighted_avg(wspd, weight) AS wspd, weighted_avg(wpgt, weight) AS wpgt, weighted_avg(pres, weight) AS pres,
           weighted_avg(sin(radians(wdir)), weight) AS u, weighted_avg(cos(radians(wdir)), weight) AS v
    FROM links JOIN lent USING (source) GROUP BY city, date
), days AS (
    SELECT city, date, w.date IS NULL AS is_missing FROM pollution_store FULL JOIN weather_store w USING (city, date)
)
SELECT city, date, is_missing, coalesce(n_sources, 0) AS n_sources, tavg, prcp,
       if(sqrt(u * u + v * v) >= 1e-6, (round(degrees(atan2(u, v)), 6) + 360) % 360, NULL) AS wdir, wspd, wpgt, pres
FROM days SEMI JOIN placed USING (city) LEFT JOIN means USING (city, date)
