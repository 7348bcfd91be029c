-- Every candidate place of every valid geocoder answer.
WITH answers AS (
    SELECT city, CASE WHEN json_valid(body) THEN json_extract(body, '$.results[*]') END AS results
    FROM geocode_responses
), places AS (
    SELECT city, generate_subscripts(results, 1) - 1 AS pos, unnest(results) AS place FROM answers
)
SELECT city, pos::INTEGER AS pos, place ->> 'name' AS name, place ->> 'country_code' AS country_code,
       (place ->> 'latitude')::DOUBLE AS latitude, (place ->> 'longitude')::DOUBLE AS longitude,
       (place ->> 'elevation')::DOUBLE AS elevation, (place ->> 'population')::BIGINT AS population
FROM places
