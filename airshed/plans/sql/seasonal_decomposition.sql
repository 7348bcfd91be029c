-- Around each day, the weighted fit of y on the offset u and the yearly cosine c and sine s.
-- Centring removes the level from the normal equations, and the next step removes u.
WITH known AS (
    SELECT city, date, pm10_mean FROM pollution_store WHERE isfinite(pm10_mean)
), pairs AS (
    SELECT own.*, other.pm10_mean AS y, (other.date - own.date) / 548 AS u, pow(1 - pow(abs(u), 3), 3) AS w,
           cos(2 * pi() * u * 548 / 365.25) AS c, sin(2 * pi() * u * 548 / 365.25) AS s
    FROM known own JOIN known other USING (city) WHERE abs(other.date - own.date) < 548
), centred AS (
    SELECT city, date, pm10_mean, count(*) AS n_days,
           wavg(y, w) AS y0, wavg(u, w) AS u0, wavg(c, w) AS c0, wavg(s, w) AS s0,
           wavg(u * u, w) - u0 * u0 AS uu, wavg(u * c, w) - u0 * c0 AS uc, wavg(u * s, w) - u0 * s0 AS us,
           wavg(c * c, w) - c0 * c0 AS cc, wavg(c * s, w) - c0 * s0 AS cs, wavg(s * s, w) - s0 * s0 AS ss,
           wavg(u * y, w) - u0 * y0 AS uy, wavg(c * y, w) - c0 * y0 AS cy, wavg(s * y, w) - s0 * y0 AS sy
    FROM pairs GROUP BY city, date, pm10_mean
), reduced AS (
    SELECT * REPLACE (cc - uc * uc / uu AS cc, cs - uc * us / uu AS cs, ss - us * us / uu AS ss,
                      cy - uc * uy / uu AS cy, sy - us * uy / uu AS sy)
    FROM centred
), solved AS (
    SELECT *, if(n_days >= 365, cc * ss - cs * cs, NULL) AS determinant,
           (cy * ss - sy * cs) / determinant AS seasonal, (sy * cc - cy * cs) / determinant AS sine,
           y0 - (uy - seasonal * uc - sine * us) / uu * u0 - seasonal * c0 - sine * s0 AS trend
    FROM reduced
)
SELECT city, date, pm10_mean, n_days, trend, seasonal, pm10_mean - trend - seasonal AS remainder FROM solved
