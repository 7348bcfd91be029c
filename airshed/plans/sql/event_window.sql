-- Each event's panel days strictly between its bounds.
SELECT event_id, city, date, pm10_mean, (date - event_date)::INTEGER AS day_offset,
       coalesce(date = event_date, false) AS is_event_day
FROM event_windows JOIN {panel_days} USING (city)
WHERE date_from < date AND date < date_to
