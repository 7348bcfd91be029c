-- The readings with a finite value of 0 or more, with their local day.
SELECT *, ts_local::DATE AS date FROM readings WHERE isfinite(value) AND value >= 0
