-- Both stores stacked under their kind.
SELECT 'pollution' AS kind, * FROM {stored_pollution}
UNION ALL BY NAME
SELECT 'weather' AS kind, * FROM {stored_weather}
