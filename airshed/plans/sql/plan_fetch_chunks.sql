-- Each valid pollution request in 30-day chunks from its first available day.
WITH clamped AS (
    SELECT request_id, city, greatest(first_day, first_available::DATE) AS start, last_day
    FROM {checked_requests} LEFT JOIN {earliest_available} USING (city)
    WHERE status = 'ok' AND kind = 'pollution'
)
SELECT request_id, (shift // 30)::INTEGER AS chunk_no, city, start + shift::INTEGER AS chunk_from,
       least(chunk_from + 30, last_day + 1) AS chunk_to
FROM (SELECT *, unnest(range(0, last_day - start + 1, 30)) AS shift FROM clamped)
