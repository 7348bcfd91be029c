-- The narrowest type of each named column of each export.
WITH counted AS (
    SELECT file_id, position, column_name, count(*) FILTER (is_value) AS n_values,
           count(*) FILTER (is_value AND regexp_full_match(field, '[+-]?\d{1,18}')) AS n_whole,
           count(as_number) FILTER (is_value) AS n_numbers, count(as_date) FILTER (is_value) AS n_dates
    FROM (SELECT *, field <> '' AND NOT is_header AS is_value FROM {export_fields} WHERE column_name <> '')
    GROUP BY ALL
)
SELECT file_id, position, column_name,
       CASE n_values WHEN 0 THEN 'empty' WHEN n_whole THEN 'bigint' WHEN n_numbers THEN 'double'
                     WHEN n_dates THEN 'date' ELSE 'string' END AS data_type,
       n_values
FROM counted
