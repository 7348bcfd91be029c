"""Date range operations: range joins to daily data, merging, gap detection and chunking.

A range is a row with ``city``, ``first_day`` and ``last_day``. Both bounds are inclusive.
"""

from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.domain import CHUNK_DAYS
from airshed.operators.skew import salted_join
from airshed.runtime import estimate_measurement_partitions

WEEK_SLOTS = 128
MAX_SPANS = 16


def _week_index(date_col: str) -> Column:
    return F.floor(F.unix_date(date_col) / 7)


def _drop_empty_ranges(ranges: DataFrame) -> DataFrame:
    return ranges.filter(F.col("first_day") <= F.col("last_day"))


def compute_covering_spans(ranges: DataFrame) -> list[tuple[Column, Column]]:
    """Return (first, last) date literals that together cover all ranges, for predicate pushdown.

    Only the ``MAX_SPANS - 1`` largest gaps between ranges are excluded, which keeps the predicate short.
    """
    by_month = _drop_empty_ranges(ranges).groupBy(F.trunc("first_day", "month"))
    bounds = by_month.agg(
        F.min(F.unix_date("first_day")).alias("first"),
        F.max(F.unix_date("last_day")).alias("last"),
    )
    monthly_spans = sorted(
        (row.first, row.last) for row in bounds.select("first", "last").collect()
    )
    if not monthly_spans:
        return []
    running_max_ends = list(accumulate((last for _, last in monthly_spans), max))
    gaps = [
        (end, first)
        for end, (first, _) in zip(running_max_ends, monthly_spans[1:])
        if first > end + 1
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_SPANS - 1]
    endpoints = [
        F.date_from_unix_date(F.lit(day))
        for day in sorted(
            [monthly_spans[0][0], *chain(*largest_gaps), running_max_ends[-1]]
        )
    ]
    return list(zip(endpoints[::2], endpoints[1::2]))


def join_days_to_ranges(
    ranges: DataFrame, days: DataFrame, on: tuple[str, ...] = ("city",)
) -> DataFrame:
    """Join each range to the rows of ``days`` whose ``date`` falls within it.

    Joining on city alone would compare each range with all of the city's days, so the week is added to
    the join key and hot keys are salted. Weeks are taken modulo ``WEEK_SLOTS``, which caps the number
    of keys for a range of any length; the date filter keeps the result exact.
    """
    first_week = _week_index("first_day")
    last_week = _week_index("last_day")
    weeks = F.sequence(first_week, F.least(last_week, first_week + WEEK_SLOTS - 1))
    ranges_by_week = (
        _drop_empty_ranges(ranges)
        .withColumn("_slot", F.explode(weeks))
        .withColumn("_slot", F.pmod("_slot", F.lit(WEEK_SLOTS)))
    )
    days_by_week = days.withColumn(
        "_slot", F.pmod(_week_index("date"), F.lit(WEEK_SLOTS))
    )
    return (
        salted_join(
            ranges_by_week,
            days_by_week,
            [*on, "_slot"],
            tasks=max(
                estimate_measurement_partitions(ranges),
                estimate_measurement_partitions(days),
            ),
        )
        .filter("date BETWEEN first_day AND last_day")
        .drop("_slot")
    )


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each city's overlapping ranges. The output per city is bounded by the number of calendar days."""
    city_window = Window.partitionBy("city").orderBy("first_day")
    previous_max_end = F.max("last_day").over(
        city_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _drop_empty_ranges(ranges)
        .groupBy("city", "first_day")
        .agg(F.max("last_day").alias("last_day"))
        .withColumn("after_gap", F.col("first_day") > previous_max_end)
        .withColumn("span_no", F.count_if("after_gap").over(city_window))
        .groupBy("city", "span_no")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        .drop("span_no")
    )


def find_missing_ranges(ranges: DataFrame, days: DataFrame) -> DataFrame:
    """Return the non-overlapping subranges of ``ranges`` for which ``days`` has no rows."""
    spans = merge_ranges(ranges)
    existing_days = days.selectExpr("city AS _city", "date")
    in_range = (F.col("city") == F.col("_city")) & F.col("date").between(
        F.col("first_day"), F.col("last_day")
    )
    dates = F.sort_array(F.collect_list("date"))
    boundaries = F.concat(
        F.array(F.col("first_day") - 1), dates, F.array(F.col("last_day") + 1)
    )
    gaps = F.zip_with(
        "posts",
        F.slice("posts", 2, F.size("posts")),
        lambda prev_date, next_date: F.struct(
            (prev_date + 1).alias("first_day"), (next_date - 1).alias("last_day")
        ),
    )
    span_boundaries = (
        spans.join(existing_days.hint("merge"), in_range, "left")
        .groupBy(spans.columns)
        .agg(boundaries.alias("posts"))
    )
    return _drop_empty_ranges(span_boundaries.select("city", F.inline(gaps)))


def mark_days_in_ranges(days: DataFrame, ranges: DataFrame, flag_col: str) -> DataFrame:
    """Add the boolean column ``flag_col``, true where ``date`` falls within any range for the row's city."""
    spans = merge_ranges(ranges).toDF("_city", "_first", "_last")
    in_range = (F.col("city") == F.col("_city")) & F.col("date").between(
        F.col("_first"), F.col("_last")
    )
    flagged = days.join(spans, in_range, "left").withColumn(
        flag_col, F.col("_city").isNotNull()
    )
    return flagged.drop(*spans.columns)


def split_into_chunks(ranges: DataFrame, chunk_days: int = CHUNK_DAYS) -> DataFrame:
    """Split each range into chunks numbered ``chunk_no``, from ``chunk_from`` (inclusive) to ``chunk_to`` (exclusive)."""
    last_chunk = F.floor(F.datediff("last_day", "first_day") / chunk_days).cast("int")
    return (
        _drop_empty_ranges(ranges)
        .withColumn("chunk_no", F.explode(F.sequence(F.lit(0), last_chunk)))
        .withColumn(
            "chunk_from", F.date_add("first_day", F.col("chunk_no") * chunk_days)
        )
        .withColumn(
            "chunk_to",
            F.least(F.date_add("chunk_from", chunk_days), F.date_add("last_day", 1)),
        )
        .drop("first_day", "last_day")
    )
