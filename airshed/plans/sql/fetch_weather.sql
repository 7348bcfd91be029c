-- The known days of each valid weather request.
SELECT request_id, d.*
FROM {checked_requests} r JOIN {known_weather} d ON d.city = r.city AND date BETWEEN first_day AND last_day
WHERE status = 'ok' AND kind = 'weather'
