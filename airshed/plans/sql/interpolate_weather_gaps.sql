-- Each missing weather value with its nearest known neighbours and the point on the line between them.
WITH cells AS (
    FROM {fill_calendar_gaps} UNPIVOT INCLUDE NULLS (stored FOR measure IN (tavg, prcp, wdir, wspd, wpgt, pres))
), known AS (
    FROM cells WHERE isfinite(stored)
), gaps AS (
    SELECT g.city, g.date, g.measure, p.date AS prev_date, p.stored AS prev_value,
           n.date AS next_date, n.stored AS next_value,
           (g.date - p.date) / (n.date - p.date) AS share, ((n.stored - p.stored) % 360 + 360) % 360 AS clockwise,
           round(p.stored + share * if(clockwise > 180.000001, clockwise - 360, clockwise), 6) AS turned
    FROM (FROM cells WHERE isfinite(stored) IS NOT TRUE) g
    ASOF LEFT JOIN known p ON g.city = p.city AND g.measure = p.measure AND g.date > p.date
    ASOF LEFT JOIN known n ON g.city = n.city AND g.measure = n.measure AND g.date < n.date
)
SELECT * EXCLUDE (share, clockwise, turned),
       if(measure = 'wdir', (turned % 360 + 360) % 360, prev_value + share * (next_value - prev_value)) AS value
FROM gaps
