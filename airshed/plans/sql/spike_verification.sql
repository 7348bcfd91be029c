-- Each station's spike days, by what the other stations of its city measured on them.
WITH peaks AS (
    SELECT city, station_id, parameter, date, max(value) AS peak FROM {particulates_near_cities} GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT max(peer.peak) FROM peaks peer
        WHERE (peer.city, peer.parameter, peer.date) = (own.city, own.parameter, own.date)
          AND peer.station_id <> own.station_id
    ) AS peer_peak
    FROM peaks own
)
SELECT city, station_id, parameter, count(*) AS n_days, max(peak) AS peak,
       count(*) FILTER (peak >= 500 AND peer_peak IS NULL) AS unchecked_days,
       count(*) FILTER (peak >= 500 AND peer_peak >= 500) AS shared_days,
       count(*) FILTER (peak >= 500 AND peer_peak < 500) AS isolated_days
FROM compared GROUP BY city, station_id, parameter
