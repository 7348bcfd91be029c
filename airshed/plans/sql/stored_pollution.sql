-- The pollution store with NaN as null.
SELECT city, date, if(isnan(COLUMNS(* EXCLUDE (city, date))), NULL, COLUMNS(* EXCLUDE (city, date))) AS "\0"
FROM pollution_store
