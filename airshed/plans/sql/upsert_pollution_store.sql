-- The pollution store after the feed's days have replaced or joined its own.
WITH winners AS (
    SELECT * EXCLUDE (is_new),
           CASE WHEN count(*) OVER same_day = 2 THEN 'replaced' WHEN is_new THEN 'inserted' ELSE 'kept' END AS action
    FROM (SELECT *, false AS is_new FROM {stored_pollution} UNION ALL SELECT *, true FROM {daily_pollution})
    WINDOW same_day AS (PARTITION BY city, date)
    QUALIFY is_new = max(is_new) OVER same_day
)
SELECT *, (row_number() OVER (PARTITION BY city ORDER BY date))::INTEGER AS day_no FROM winners
