-- Each placed station's days, blended from the four nearest cities with weather by inverse distance.
WITH links AS (
    SELECT station_id, c.city, 2 * 6371 * asin(sqrt(least(1,
               pow(sin(radians(s.latitude - c.latitude) / 2), 2) + cos(radians(s.latitude))
               * cos(radians(c.latitude)) * pow(sin(radians(s.longitude - c.longitude) / 2), 2)
           ))) AS km, 1 / greatest(km, 1) AS weight
    FROM (FROM stations WHERE isfinite(latitude) AND isfinite(longitude) AND (latitude <> 0 OR longitude <> 0)) s,
         (FROM {city_centres} SEMI JOIN weather_store USING (city) WHERE isfinite(latitude) AND isfinite(longitude)) c
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY round(km, 6), c.city) <= 4
), lent AS (
    SELECT city, date, if(isfinite(COLUMNS(* EXCLUDE (city, date))), COLUMNS(* EXCLUDE (city, date)), NULL) AS "\0"
    FROM weather_store
), means AS (
    SELECT station_id, date, count(*)::INTEGER AS n_sources, min(km) AS nearest_km,
           weighted_avg(tavg, weight) AS tavg, weighted_avg(prcp, weight) AS prcp,
           weighted_avg(wspd, weight) AS wspd, weighted_avg(wpgt, weight) AS wpgt, weighted_avg(pres, weight) AS pres,
           weighted_avg(sin(radians(wdir)), weight) AS u, weighted_avg(cos(radians(wdir)), weight) AS v
    FROM links JOIN lent USING (city) GROUP BY station_id, date
)
SELECT station_id, date, n_sources, nearest_km, tavg, prcp,
       if(sqrt(u * u + v * v) >= 1e-6, (round(degrees(atan2(u, v)), 6) + 360) % 360, NULL) AS wdir, wspd, wpgt, pres
FROM means
