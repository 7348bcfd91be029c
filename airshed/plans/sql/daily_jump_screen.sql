-- Each daily mean against the median and median deviation of the fifteen days around it.
WITH known AS (
    SELECT city, date, measure, value
    FROM pollution_store UNPIVOT (value FOR measure IN (pm10_mean, pm25_mean)) WHERE isfinite(value)
), windows AS (
    SELECT own.*, count(*) AS n_days, median(other.value) AS median, mad(other.value) AS mad
    FROM known own JOIN known other USING (city, measure) WHERE abs(other.date - own.date) <= 7 GROUP BY ALL
)
SELECT *, if(n_days >= 7, round(abs(value - median) - 5 * 1.4826 * mad, 6) > 0, NULL) AS is_jump FROM windows
