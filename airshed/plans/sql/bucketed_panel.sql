-- The registered cities' days that both stores hold, with calendar features. Buckets change no row.
SELECT *, month(date)::INTEGER AS month, (isodow(date) - 1)::INTEGER AS day, monthname(date) AS month_string,
       (isodow(date) > 5)::INTEGER AS is_weekend
FROM {panel_days} SEMI JOIN cities USING (city)
