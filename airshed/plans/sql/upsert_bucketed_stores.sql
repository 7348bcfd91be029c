-- Both stores as the two plain upserts leave them. Buckets change no row.
SELECT 'pollution' AS kind, * EXCLUDE (action, day_no) FROM {upsert_pollution_store}
UNION ALL BY NAME SELECT 'weather' AS kind, * EXCLUDE (action, day_no) FROM {upsert_weather_store}
