-- One figure per metric, place and year: the first in the latest sheet that has the place.
WITH latest AS (
    SELECT metric, field AS place, max(sheet_id) AS latest_id
    FROM {sheet_fields} WHERE line_no = 1 AND column_no > 1 GROUP BY ALL
)
SELECT metric, place, year, figure
FROM {sheet_figures} JOIN latest USING (metric, place)
WHERE sheet_id IS NOT DISTINCT FROM latest_id
QUALIFY row_number() OVER (PARTITION BY metric, place, year ORDER BY line_no, column_no) = 1
