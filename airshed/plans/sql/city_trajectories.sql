-- The panel's particulate series in long form.
SELECT city, measure, date, value,
       (row_number() OVER (PARTITION BY city, measure ORDER BY date))::INTEGER AS point_no
FROM (UNPIVOT {panel_days} ON pm10_mean, pm25_mean, pm10_max, pm25_max INTO NAME measure VALUE value)
