"""Validate, plan and serve requests for a city's daily data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.domain import LOOKBACK_DAYS, MEASURES_BY_KIND
from airshed.functions.dates import day_count, parse_typed_date
from airshed.operators.ranges import join_days_to_ranges
from airshed.operators.skew import LookupTable
from airshed.operators.spelling import with_ambiguity_flag, with_resolved_city
from airshed.operators.stores import union_by_kind

OK = "ok"


def check_requests(requests: DataFrame, cities: DataFrame) -> DataFrame:
    """Add a validation ``status`` and, for ``ok`` requests, ``country_code``, ``first_day`` and ``last_day``.

    A null bound defaults to that of the lookback window ending on the request date.
    """

    def parse_bound(name: str, default: Column) -> Column:
        return F.when(F.col(name).isNull(), default).otherwise(
            parse_typed_date(F.col(name))
        )

    request_date = F.col("requested_at").cast("date")
    first_day = F.col("first_day")
    last_day = F.col("last_day")
    status = (
        F.when(~F.col("kind").isin(*MEASURES_BY_KIND).eqNullSafe(True), "bad_kind")
        .when(F.col("country_code").isNull(), "unknown_city")
        .when(first_day.isNull() | last_day.isNull(), "bad_date")
        .when(first_day > last_day, "reversed")
        .otherwise(OK)
    )
    resolved_cols = ("country_code", "first_day", "last_day")
    parsed_requests = requests.withColumns(
        {
            "first_day": parse_bound(
                "date_from", F.date_sub(request_date, LOOKBACK_DAYS)
            ),
            "last_day": parse_bound("date_to", request_date),
        }
    )
    return (
        LookupTable(cities.select("city", "country_code"))
        .join(parsed_requests, ["city"], "left")
        .withColumn("status", status)
        .withColumns(
            {name: F.when(F.col("status") == OK, F.col(name)) for name in resolved_cols}
        )
        .select(*requests.columns, "status", *resolved_cols)
    )


def validate_corrected_requests(
    requests: DataFrame, resolutions: DataFrame, cities: DataFrame
) -> DataFrame:
    """Run ``check_requests`` using the cities that ``spelling.resolve_names`` matched to the ``typed`` names.

    Serving the wrong city is worse than serving none, so a tied match gets the status ``ambiguous_city``.
    """
    checked = check_requests(
        with_resolved_city(requests, LookupTable(with_ambiguity_flag(resolutions))),
        cities,
    )
    status = F.when(F.col("is_ambiguous"), "ambiguous_city").otherwise(F.col("status"))
    return checked.withColumn("status", status).drop("is_ambiguous")


def filter_valid(checked: DataFrame, kind: str | None = None) -> DataFrame:
    """Return the valid requests as date ranges, optionally filtered by ``kind``."""
    valid = checked.filter(F.col("status") == OK)
    if kind is not None:
        valid = valid.filter(F.col("kind") == kind)
    return valid.select("request_id", "city", "kind", "first_day", "last_day")


def filter_rejected(checked: DataFrame) -> DataFrame:
    """Return the requests that failed validation, as submitted, each with a ``reason``."""
    rejected = checked.filter(F.col("status") != OK).drop(
        "country_code", "first_day", "last_day"
    )
    return rejected.withColumnRenamed("status", "reason")


def compute_coverage(requests: DataFrame, stores: Mapping[str, DataFrame]) -> DataFrame:
    """Count the days each valid request expects and how many of them are in the store for its kind."""
    stored_days = union_by_kind(stores).select("kind", "city", "date")
    stored_counts = (
        join_days_to_ranges(requests, stored_days, on=("kind", "city"))
        .groupBy("request_id")
        .agg(F.count("*").alias("stored_days"))
    )
    return (
        requests.join(stored_counts, "request_id", "left")
        .fillna(0, ["stored_days"])
        .withColumn("expected_days", day_count(F.col("first_day"), F.col("last_day")))
        .select("request_id", "city", "kind", "expected_days", "stored_days")
        .withColumn("needs_more_data", F.col("stored_days") < F.col("expected_days"))
    )


def serve_requests(
    requests: DataFrame, stored: DataFrame, fetched: DataFrame
) -> DataFrame:
    """Return the daily rows for each valid request, tagged with their ``origin``: ``store`` or ``feed``."""
    days = stored.withColumn("origin", F.lit("store")).unionByName(
        fetched.withColumn("origin", F.lit("feed"))
    )
    return join_days_to_ranges(requests, days).select("request_id", *days.columns)
