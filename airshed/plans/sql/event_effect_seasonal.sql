-- Each event's change in PM10 beside that of the same days 52 weeks earlier.
WITH earlier AS (
    SELECT event_id, avg(pm10_mean) FILTER (date >= event_date - 364)
                     - avg(pm10_mean) FILTER (date < event_date - 364) AS change_year_before
    FROM event_windows JOIN {panel_days} USING (city)
    WHERE date_from - 364 < date AND date < date_to - 364
    GROUP BY event_id
)
SELECT event_id, city, change, change_year_before, change - change_year_before AS net_change
FROM event_windows JOIN {event_effect} USING (event_id) LEFT JOIN earlier USING (event_id)
WHERE change IS NOT NULL
