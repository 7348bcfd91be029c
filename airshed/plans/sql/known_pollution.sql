-- The stored pollution days, and the feed's for the days that the store lacks.
FROM (SELECT *, 'store' AS origin FROM {stored_pollution} UNION ALL SELECT *, 'feed' FROM {daily_pollution})
QUALIFY origin = max(origin) OVER (PARTITION BY city, date)
