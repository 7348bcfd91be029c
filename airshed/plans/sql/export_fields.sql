-- Every field of the export lines that are as wide as their header, read as a number and as a date.
WITH cells AS (
    SELECT * EXCLUDE (fields, header), generate_subscripts(header, 1)::INTEGER AS position,
           unnest(header) AS column_name, unnest(fields) AS field
    FROM {export_lines} WHERE len(fields) = len(header)
)
SELECT *,
       CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(TRY_CAST(field AS DOUBLE)) THEN TRY_CAST(field AS DOUBLE) END AS as_number,
       CASE WHEN regexp_full_match(field, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(field AS DATE) END AS as_date
FROM cells
