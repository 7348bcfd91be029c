-- The gaps between the stored days of each kind and city.
SELECT kind, city, date + 1 AS gap_from, following - 1 AS gap_to, (following - date - 1)::INTEGER AS n_days
FROM (SELECT *, lead(date) OVER (PARTITION BY kind, city ORDER BY date) AS following FROM {csv_store_round_trip})
WHERE following > date + 1
