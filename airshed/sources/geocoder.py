"""Parse stored geocoder responses: JSON objects with a ``results`` array of candidate places."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Population is a decimal so that both 12000 and 12000.0 parse to the same integer value.
PLACE_SCHEMA = "name string, country_code string, latitude double, longitude double, elevation double, population decimal(18, 0)"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _is_single_json_value(body: Column) -> Column:
    """Check that ``body`` is exactly one JSON value.

    ``from_json`` ignores trailing text. Wrapping the body in an array makes that text a parse error.
    """
    return F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))).eqNullSafe(2)


def parse_results(body: Column) -> Column:
    """Parse a response's candidate array, returning null if it is missing or the body is not valid JSON.

    Elements are parsed independently, so a malformed one gets null fields without affecting the others.
    """
    elements = F.when(
        _is_single_json_value(body),
        F.from_json(body, "results array<string>", STRICT_JSON)["results"],
    )
    return F.transform(
        elements,
        lambda element: F.when(
            element.startswith("{"), F.from_json(element, PLACE_SCHEMA, STRICT_JSON)
        ),
    )


def explode_candidates(responses: DataFrame) -> DataFrame:
    """Return one row per candidate place, with its position ``pos`` in the response."""
    return (
        responses.select(
            "city", F.posexplode(parse_results(F.col("body"))).alias("pos", "place")
        )
        .select("city", "pos", "place.*")
        .withColumn("population", F.col("population").cast("bigint"))
    )


def unusable_answers(responses: DataFrame) -> DataFrame:
    """Return the responses that have no candidates, each with a ``reason``."""
    body = F.col("body")
    reason = (
        F.when(body.isNull(), "no_body")
        .when(~_is_single_json_value(body), "invalid_json")
        .when(F.get_json_object(body, "$.error") == "true", "error_answer")
        .otherwise("no_results")
    )
    n_candidates = F.coalesce(F.array_size(parse_results(body)), F.lit(0))
    return responses.filter(n_candidates == 0).withColumn("reason", reason)
