-- The good export lines, one per kind, city and date.
WITH named AS (
    SELECT *, lower(column_name) AS name FROM {export_fields} WHERE NOT is_header
), lines AS (
    SELECT kind, city, max(as_date) FILTER (name = 'date') AS date, file_id, line_no,
           max(as_number) FILTER (name = 'pm10_mean') AS pm10_mean,
           max(as_number) FILTER (name = 'pm25_mean') AS pm25_mean,
           max(as_number) FILTER (name = 'pm10_max') AS pm10_max,
           max(as_number) FILTER (name = 'pm25_max') AS pm25_max,
           max(as_number) FILTER (name = 'pm10_min') AS pm10_min,
           max(as_number) FILTER (name = 'pm25_min') AS pm25_min,
           max(as_number) FILTER (name = 'tavg') AS tavg, max(as_number) FILTER (name = 'prcp') AS prcp,
           max(as_number) FILTER (name = 'wdir') AS wdir, max(as_number) FILTER (name = 'wspd') AS wspd,
           max(as_number) FILTER (name = 'wpgt') AS wpgt, max(as_number) FILTER (name = 'pres') AS pres
    FROM named
    GROUP BY kind, city, file_id, line_no
    HAVING bool_and(field = '' OR as_number IS NOT NULL
                    OR NOT regexp_full_match(name, 'pm(10|25)_(mean|max|min)|tavg|prcp|wdir|wspd|wpgt|pres'))
)
SELECT * EXCLUDE (line_no) FROM lines WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, city, date ORDER BY file_id DESC, line_no DESC) = 1
