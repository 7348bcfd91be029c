-- Wind speeds as z-scores within their city.
WITH days AS {stored_weather}, scales AS (
    SELECT city, avg(wspd) AS mean, stddev_samp(wspd) AS deviation
    FROM days GROUP BY city HAVING count(DISTINCT wspd) > 1
)
SELECT city, date, wspd, (wspd - mean) / deviation AS wspd_z FROM days LEFT JOIN scales USING (city)
