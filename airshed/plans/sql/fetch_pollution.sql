-- The known days of each valid pollution request.
SELECT request_id, d.*
FROM {checked_requests} r JOIN {known_pollution} d ON d.city = r.city AND date BETWEEN first_day AND last_day
WHERE status = 'ok' AND kind = 'pollution'
