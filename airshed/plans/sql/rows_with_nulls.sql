-- The joined days that lack a measure, with the names of those measures.
SELECT *, concat_ws(',',
           if(pm10_mean IS NULL, 'pm10_mean', NULL), if(pm25_mean IS NULL, 'pm25_mean', NULL),
           if(pm10_max IS NULL, 'pm10_max', NULL), if(pm25_max IS NULL, 'pm25_max', NULL),
           if(pm10_min IS NULL, 'pm10_min', NULL), if(pm25_min IS NULL, 'pm25_min', NULL),
           if(tavg IS NULL, 'tavg', NULL), if(prcp IS NULL, 'prcp', NULL), if(wdir IS NULL, 'wdir', NULL),
           if(wspd IS NULL, 'wspd', NULL), if(wpgt IS NULL, 'wpgt', NULL), if(pres IS NULL, 'pres', NULL)
       ) AS missing
FROM {joined_days} WHERE missing <> ''
