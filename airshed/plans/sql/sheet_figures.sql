-- A figure for each sheet, year line and place heading.
WITH fields AS (SELECT *, concat(metric, sheet_id) AS sheet FROM {sheet_fields})
SELECT h.metric, h.sheet_id, h.field AS place, TRY_CAST(y.field AS INTEGER) AS year, y.line_no, h.column_no,
       CASE WHEN regexp_full_match(c.field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(TRY_CAST(c.field AS DOUBLE)) THEN TRY_CAST(c.field AS DOUBLE) END AS figure
FROM fields h
JOIN fields y ON y.sheet = h.sheet AND y.line_no > 1 AND y.column_no = 1
LEFT JOIN fields c ON c.sheet = h.sheet AND c.line_no = y.line_no AND c.column_no = h.column_no
WHERE h.line_no = 1 AND h.column_no > 1 AND regexp_full_match(y.field, ' *[+-]?\d{1,9} *')
