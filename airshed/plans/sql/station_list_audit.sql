-- Every listed or reporting station, with what its readings say against its entry in the list.
WITH paired AS (
    SELECT station_id, count(s.station_id) > 0 AS listed, count(r.station_id) AS n_readings,
           count(*) FILTER (ts_utc < first_updated) AS n_early,
           max(CASE WHEN abs(r.latitude) <= 90 AND abs(r.longitude) <= 180
                     AND abs(s.latitude) <= 90 AND abs(s.longitude) <= 180
               THEN 2 * 6371 * asin(sqrt(least(1,
                   pow(sin(radians(r.latitude - s.latitude) / 2), 2) + cos(radians(r.latitude))
                   * cos(radians(s.latitude)) * pow(sin(radians(r.longitude - s.longitude) / 2), 2)
               ))) END) AS max_offset_km,
           list_sort(list_distinct(coalesce(any_value(parameters), []))) AS declared,
           list_sort(list_distinct(list(parameter))) AS delivered
    FROM stations s FULL JOIN readings r USING (station_id) GROUP BY station_id
)
SELECT station_id, CASE WHEN NOT listed THEN 'unlisted' WHEN n_readings = 0 THEN 'silent' ELSE 'reporting' END AS status,
       n_readings, n_early, max_offset_km,
       coalesce(array_to_string([p FOR p IN delivered IF p NOT IN declared], ','), '') AS undeclared,
       coalesce(array_to_string([p FOR p IN declared IF p NOT IN delivered], ','), '') AS undelivered
FROM paired
