-- The trimmed fields of each export's lines that are not empty, beside the file's header.
WITH split AS (
    SELECT file_id, kind, city, regexp_split_to_array(body, '\r?\n') AS lines FROM daily_files
), numbered AS (
    SELECT file_id, kind, city, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM split
), filled AS (
    SELECT * EXCLUDE (line), [trim(field, ' ') FOR field IN string_split(line, ',')] AS fields
    FROM numbered WHERE line <> ''
)
SELECT *, first_value(fields) OVER file AS header, row_number() OVER file = 1 AS is_header
FROM filled
WINDOW file AS (PARTITION BY file_id ORDER BY line_no)
