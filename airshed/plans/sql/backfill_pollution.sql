-- Each placed city's history in 30-day chunks, with the readings and days in each.
WITH starts AS (
    SELECT city, greatest(DATE '2023-02-01', first_available::DATE) AS start FROM {earliest_available}
), chunks AS (
    SELECT city, (shift // 30)::INTEGER AS chunk_no, start + shift::INTEGER AS chunk_from,
           least(chunk_from + 30, DATE '2025-01-31') AS chunk_to
    FROM (SELECT *, unnest(range(0, DATE '2025-01-31' - start, 30)) AS shift FROM starts)
)
SELECT c.city, chunk_no, chunk_from, chunk_to, count(date) AS n_readings, count(DISTINCT date) AS n_days
FROM chunks c
LEFT JOIN (FROM {particulates_near_cities} WHERE entity = 'government') r
    ON r.city = c.city AND date >= chunk_from AND date < chunk_to
GROUP BY ALL
