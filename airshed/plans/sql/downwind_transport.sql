-- Each city's PM10 against its nearest neighbour's of the day before, downwind and otherwise.
WITH placed AS (
    SELECT city, radians(latitude) AS north, radians(longitude) AS east FROM {city_centres}
    WHERE latitude + longitude IS NOT NULL AND city IN (SELECT city FROM pollution_store WHERE isfinite(pm10_mean))
), neighbours AS (
    SELECT c.city, n.city AS neighbour, 2 * 6371 * asin(sqrt(least(1,
               pow(sin((c.north - n.north) / 2), 2) + cos(c.north) * cos(n.north) * pow(sin((c.east - n.east) / 2), 2)
           ))) AS distance_km,
           degrees(atan2(sin(c.east - n.east) * cos(c.north),
                         cos(n.north) * sin(c.north) - sin(n.north) * cos(c.north) * cos(c.east - n.east))) AS bearing
    FROM placed c JOIN placed n ON c.city <> n.city WHERE round(distance_km, 6) > 0
    QUALIFY row_number() OVER (PARTITION BY c.city ORDER BY round(distance_km, 6), n.city) = 1
), pairs AS (
    SELECT n.city, there.pm10_mean AS sent, here.pm10_mean AS received,
           abs(wdir + 180 - bearing) % 360 AS angle, least(angle, 360 - angle) <= 45 AS downwind
    FROM neighbours n
    JOIN pollution_store there ON there.city = n.neighbour
    JOIN weather_store wind ON wind.city = n.neighbour AND wind.date = there.date
    JOIN pollution_store here ON here.city = n.city AND here.date = there.date + 1
    WHERE isfinite(there.pm10_mean) AND isfinite(here.pm10_mean) AND isfinite(wdir)
), sides AS (
    SELECT city, downwind, count(*) AS n,
           if(count(DISTINCT sent) > 1 AND count(DISTINCT received) > 1, corr(sent, received), NULL) AS r
    FROM pairs GROUP BY ALL
)
SELECT city, neighbour, distance_km,
       coalesce(max(n) FILTER (downwind), 0) AS n_downwind, coalesce(max(n) FILTER (NOT downwind), 0) AS n_other,
       max(r) FILTER (downwind) AS corr_downwind, max(r) FILTER (NOT downwind) AS corr_other
FROM neighbours LEFT JOIN sides USING (city) GROUP BY ALL
