-- Each calendar day's own values, beside the line through the city's other days and its neighbours' moved blend.
WITH blends AS (
    -- The blends cover the days of either store, so the calendar stands in for the pollution store.
    WITH pollution_store AS (SELECT city, date FROM {fill_calendar_gaps})
    FROM {blend_weather} UNPIVOT (blend FOR measure IN (tavg, prcp, wdir, wspd, wpgt, pres))
), cells AS (
    SELECT city, date, measure, if(isfinite(stored), stored, NULL) AS own, blend, own - blend AS apart
    FROM (FROM {fill_calendar_gaps} UNPIVOT INCLUDE NULLS (stored FOR measure IN (tavg, prcp, wdir, wspd, wpgt, pres)))
    LEFT JOIN blends USING (city, date, measure)
), series AS (
    FROM cells UNPIVOT INCLUDE NULLS (known FOR what IN (own, apart))
), lines AS (
    SELECT s.city, s.date, s.measure, s.what, coalesce(p.known, n.known, 0) AS nearest, n.known - p.known AS step,
           p.known + (s.date - p.date) / (n.date - p.date)
               * if(s.measure = 'wdir', step - 360 * ceil((step - 180.000001) / 360), step) AS on_line
    FROM series s
    ASOF LEFT JOIN (FROM series WHERE known IS NOT NULL) p
        ON s.city = p.city AND s.measure = p.measure AND s.what = p.what AND s.date > p.date
    ASOF LEFT JOIN (FROM series WHERE known IS NOT NULL) n
        ON s.city = n.city AND s.measure = n.measure AND s.what = n.what AND s.date < n.date
), estimates AS (
    SELECT city, date, measure, own, what, if(what = 'own', on_line, blend + coalesce(on_line, nearest)) AS raw,
           CASE WHEN measure = 'wdir' THEN (raw % 360 + 360) % 360
                WHEN measure IN ('prcp', 'wspd', 'wpgt') AND raw < 0 THEN 0 ELSE raw END AS estimate
    FROM cells JOIN lines USING (city, date, measure)
)
SELECT city, date, measure, own,
       max(estimate) FILTER (what = 'own') AS line, max(estimate) FILTER (what = 'apart') AS neighbours
FROM estimates GROUP BY ALL
