-- Pearson's coefficient per city, particulate measure and weather measure.
WITH by_measure AS (UNPIVOT {panel_days} ON pm10_mean, pm25_mean, pm10_max INTO NAME measure VALUE y)
SELECT city, measure, predictor, count(*) AS n_days,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation
FROM (UNPIVOT by_measure ON tavg, prcp, wspd, wpgt, pres INTO NAME predictor VALUE x)
GROUP BY city, measure, predictor
