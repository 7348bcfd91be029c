-- Each typed name with the registered cities that it may mean, by comparing it with every one.
WITH mentions AS (
    SELECT city AS typed FROM fetch_requests UNION SELECT city FROM event_windows
), forms AS (
    SELECT name, trim(regexp_replace(lower(strip_accents(name)), '[\s\pZ]+', ' ', 'g')) AS form
    FROM (SELECT typed AS name FROM mentions UNION SELECT city FROM cities) WHERE form <> ''
), pairs AS (
    -- levenshtein counts bytes, so the code points of each pair are first given one byte each.
    SELECT t.name AS typed, c.name AS city, length(t.form) AS typed_length,
           array_to_string(list_distinct(string_split(t.form || c.form, '')), '') AS used,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS narrow,
           levenshtein(translate(t.form, used, narrow), translate(c.form, used, narrow))::INTEGER AS distance
    FROM (FROM forms WHERE name IN (SELECT typed FROM mentions)) t
    JOIN (FROM forms WHERE name IN (SELECT city FROM cities)) c ON abs(length(t.form) - length(c.form)) <= 2
)
SELECT typed, city, distance FROM pairs WHERE distance <= if(typed_length > 3, 2, 0)
