-- The days that each valid request expects and that the store holds.
SELECT request_id, r.city, r.kind, (last_day - first_day + 1)::INTEGER AS expected_days,
       count(date) AS stored_days, count(date) <= last_day - first_day AS needs_more_data
FROM {checked_requests} r
LEFT JOIN {csv_store_round_trip} d ON d.kind = r.kind AND d.city = r.city AND date BETWEEN first_day AND last_day
WHERE status = 'ok'
GROUP BY request_id, r.city, r.kind, first_day, last_day
