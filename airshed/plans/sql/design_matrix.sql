-- The training days with both targets and all features.
SELECT city, date, is_pollution, CASE WHEN pm10_mean > 0 THEN ln(pm10_mean) END AS log_pm10_mean,
       wspd, tavg, wpgt, prcp, (isodow(date) > 5)::INTEGER AS is_weekend,
       (m = 2)::INTEGER AS month_02, (m = 3)::INTEGER AS month_03, (m = 4)::INTEGER AS month_04,
       (m = 5)::INTEGER AS month_05, (m = 6)::INTEGER AS month_06, (m = 7)::INTEGER AS month_07,
       (m = 8)::INTEGER AS month_08, (m = 9)::INTEGER AS month_09, (m = 10)::INTEGER AS month_10,
       (m = 11)::INTEGER AS month_11, (m = 12)::INTEGER AS month_12
FROM (SELECT *, month(date) AS m FROM {training_days})
