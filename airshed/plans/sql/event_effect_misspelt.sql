-- Each event's effect, after a name that no table knows is replaced by the one registered city closest to it.
WITH closest AS (
    SELECT typed, min(city) AS meant, count(*) AS n_closest
    FROM (FROM {close_names} QUALIFY distance = min(distance) OVER (PARTITION BY typed)) GROUP BY typed
), known AS (
    SELECT city FROM cities UNION SELECT city FROM pollution_store UNION SELECT city FROM weather_store
), judged AS (
    SELECT e.*, meant,
           CASE WHEN city IN (FROM known) THEN 'known' WHEN n_closest = 1 THEN 'corrected'
                WHEN n_closest > 1 THEN 'ambiguous' ELSE 'unknown' END AS verdict
    FROM event_windows e LEFT JOIN closest ON typed = city
), corrected AS (
    SELECT * REPLACE (if(verdict = 'corrected', meant, judged.city) AS city), judged.city AS typed FROM judged
)
SELECT event_id, typed, e.city, verdict,
       count(pm10_mean) FILTER (date < event_date) AS n_before, avg(pm10_mean) FILTER (date < event_date) AS avg_before,
       count(pm10_mean) FILTER (date >= event_date) AS n_after, avg(pm10_mean) FILTER (date >= event_date) AS avg_after,
       avg_after - avg_before AS change
FROM corrected e LEFT JOIN {panel_days} d ON d.city = e.city AND date_from < date AND date < date_to
GROUP BY event_id, typed, e.city, verdict
