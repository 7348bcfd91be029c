-- Every field of every sheet without its quoting, by line and column. The header is line 1.
WITH sheets AS (
    SELECT 'population' AS metric, sheet_id, body FROM population_sheets
    UNION ALL SELECT metric, NULL, body FROM country_sheets
), lines AS (
    SELECT metric, sheet_id, generate_subscripts(lines, 1) AS line_no,
           regexp_extract_all(',' || unnest(lines), ',("(?:[^"]|"")*"|[^,]*)', 1) AS fields
    FROM (SELECT *, regexp_extract_all(body, '[^\r\n]+') AS lines FROM sheets)
)
SELECT * REPLACE (CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END AS field)
FROM (SELECT * EXCLUDE (fields), generate_subscripts(fields, 1) AS column_no, unnest(fields) AS field FROM lines)
