-- The newest issue of the weather feed per city and day, with NaN as null.
SELECT city, time AS date,
       if(isnan(COLUMNS('tavg|prcp|wdir|wspd|wpgt|pres')), NULL, COLUMNS('tavg|prcp|wdir|wspd|wpgt|pres')) AS "\0",
       issued_at
FROM weather_feed
QUALIFY row_number() OVER (PARTITION BY city, time ORDER BY issued_at DESC) = 1
