-- Each request's and event's city, with the runner-up.
WITH mentions AS (
    SELECT 'request' AS source, request_id AS source_id, city AS typed FROM fetch_requests
    UNION ALL SELECT 'event', event_id, city FROM event_windows
), ranked AS (
    SELECT typed, min(distance) AS distance, count(*) AS n_candidates,
           list(city ORDER BY city <> typed, distance, coalesce(population, 0) DESC, city) AS best
    FROM {close_names} LEFT JOIN {city_centres} USING (city) GROUP BY typed
)
SELECT source, source_id, typed, best[1] AS city, distance, best[2] AS runner_up,
       coalesce(n_candidates, 0) AS n_candidates
FROM mentions LEFT JOIN ranked USING (typed)
