-- Each column's position, type and number of values, counted cell by cell.
WITH records AS (
    SELECT 'readings' AS table_name, [UNPACK(alias(COLUMNS(*)))] AS names,
           [UNPACK(typeof(COLUMNS(*)))] AS types, [UNPACK(COLUMNS(*)::VARCHAR)] AS texts
    FROM readings
    UNION ALL
    SELECT 'weather_feed', [UNPACK(alias(COLUMNS(*)))], [UNPACK(typeof(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM weather_feed
    UNION ALL
    SELECT 'pollution_store', [UNPACK(alias(COLUMNS(*)))], [UNPACK(typeof(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM pollution_store
    UNION ALL
    SELECT 'weather_store', [UNPACK(alias(COLUMNS(*)))], [UNPACK(typeof(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM weather_store
), cells AS (
    SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INTEGER AS position,
           unnest(types) AS type, unnest(texts) AS text
    FROM records
)
SELECT table_name, column_name, position,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                 WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(type) END AS data_type,
       count(*) AS n_rows, count(text) FILTER (type <> 'DOUBLE' OR text NOT LIKE '%nan') AS n_present
FROM cells GROUP BY ALL
