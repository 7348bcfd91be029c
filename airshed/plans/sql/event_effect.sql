-- Mean PM10 before each event and from its day on.
SELECT event_id,
       count(pm10_mean) FILTER (day_offset < 0) AS n_before, avg(pm10_mean) FILTER (day_offset < 0) AS avg_before,
       count(pm10_mean) FILTER (day_offset >= 0) AS n_after, avg(pm10_mean) FILTER (day_offset >= 0) AS avg_after,
       avg_after - avg_before AS change
FROM event_windows LEFT JOIN {event_window} USING (event_id)
GROUP BY event_id
