-- All sheets in long form.
SELECT metric, sheet_id, place, year, figure FROM {sheet_figures}
