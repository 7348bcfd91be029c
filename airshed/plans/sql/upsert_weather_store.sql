-- The weather store after the feed's newest issues have replaced or joined its own days.
WITH fresh AS (SELECT * EXCLUDE (issued_at) FROM {newest_weather}), stored AS {stored_weather}, merged AS (
    SELECT *, 'inserted' AS action FROM fresh ANTI JOIN stored USING (city, date)
    UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN fresh USING (city, date)
    UNION ALL SELECT *, 'unchanged' FROM (FROM fresh INTERSECT FROM stored)
    UNION ALL SELECT *, 'updated' FROM (FROM fresh EXCEPT FROM stored) SEMI JOIN stored USING (city, date)
)
SELECT *, (row_number() OVER (PARTITION BY city ORDER BY date))::INTEGER AS day_no FROM merged
