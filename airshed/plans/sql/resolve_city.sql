-- The city centres with their coordinates as text.
SELECT *, latitude || ',' || longitude AS coordinates FROM {city_centres}
