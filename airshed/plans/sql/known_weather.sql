-- The stored weather days, and the feed's for the days that the store lacks.
FROM (SELECT *, 'store' AS origin FROM {stored_weather} UNION ALL SELECT *, 'feed' FROM {daily_weather})
QUALIFY origin = max(origin) OVER (PARTITION BY city, date)
