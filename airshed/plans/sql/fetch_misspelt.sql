-- The known days of each request whose city is not registered, but is closest to just one that is.
WITH closest AS (
    FROM {close_names} QUALIFY distance = min(distance) OVER (PARTITION BY typed)
), sure AS (
    SELECT typed, min(city) AS city FROM closest GROUP BY typed HAVING count(*) = 1
), days AS (
    SELECT 'pollution' AS kind, * FROM {known_pollution}
    UNION ALL BY NAME SELECT 'weather' AS kind, * FROM {known_weather}
)
SELECT d.kind, request_id, d.* EXCLUDE (kind)
FROM {checked_requests} r JOIN sure s ON s.typed = r.city
JOIN days d ON d.city = s.city AND d.kind = r.kind AND date BETWEEN first_day AND last_day
WHERE status = 'unknown_city'
