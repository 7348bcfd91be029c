-- Each city label with the registered city that it equals, exactly or once folded.
WITH labels AS (
    SELECT city AS label, count(*) AS n_readings FROM readings WHERE city IS NOT NULL GROUP BY ALL
)
SELECT label, coalesce(min(city) FILTER (city = label), min(city)) AS city,
       CASE bool_or(city = label) WHEN true THEN 'exact' WHEN false THEN 'folded' ELSE 'none' END AS matched_by,
       n_readings
FROM labels LEFT JOIN cities
    ON trim(regexp_replace(lower(strip_accents(label)), '[\s\pZ]+', ' ', 'g'))
     = trim(regexp_replace(lower(strip_accents(city)), '[\s\pZ]+', ' ', 'g'))
GROUP BY label, n_readings
