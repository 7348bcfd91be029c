"""Build the panel dataset of pollution and weather measures, with one row per city and day."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.domain import CITY_DAY, MEASURES_BY_KIND
from airshed.functions.air_quality import has_plausible_maxima
from airshed.functions.dates import add_calendar_columns
from airshed.runtime import ensure_partitioned_by_city


def _union_sources(sources: Mapping[str, Sequence[DataFrame]]) -> DataFrame:
    """Union all daily tables, storing each table's priority rank in a column named after its kind."""
    ranked = (
        df.withColumn(kind, F.lit(rank))
        for kind in sources
        for rank, df in enumerate(sources[kind])
    )
    # A union preserves bucketing only if the bucket key is an alias, and so is not qualified by a table name.
    aliased = (df.withColumnRenamed("city", "_city") for df in ranked)
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aliased
    )
    return unioned.withColumnRenamed("_city", "city").filter(
        "city IS NOT NULL AND date IS NOT NULL"
    )


def _pivot_sources(
    sources: Mapping[str, Sequence[DataFrame]], both_only: bool = True
) -> DataFrame:
    """Pivot to one row per city-day, choosing each kind's table by priority. ``both_only`` requires both kinds."""
    measure_cols = (
        F.min_by(name, kind).alias(name)
        for kind, names in MEASURES_BY_KIND.items()
        for name in names
    )
    has_both = (F.least(*map(F.count, MEASURES_BY_KIND)) > 0).alias("has_both")
    days = (
        ensure_partitioned_by_city(_union_sources(sources))
        .groupBy(CITY_DAY)
        .agg(*measure_cols, has_both)
    )
    return (days.filter("has_both") if both_only else days).drop("has_both")


def merge_by_priority(tables: Sequence[DataFrame]) -> DataFrame:
    """Merge same-schema tables, taking each city-day's row from the first table that has it. Preserves shared bucketing."""
    value_cols = (
        F.min_by(name, "rank").alias(name)
        for name in tables[0].columns
        if name not in CITY_DAY
    )
    return (
        ensure_partitioned_by_city(_union_sources({"rank": tables}))
        .groupBy(CITY_DAY)
        .agg(*value_cols)
    )


def joined_days(
    pollution: DataFrame, weather: DataFrame, both_only: bool = True
) -> DataFrame:
    """Join the twelve measures on city and date: inner if ``both_only``, else full outer. Each input must be unique on that key.

    The only shuffle is by city, so downstream per-city grouping, sorting and fitting need no further shuffle.
    Tables bucketed by city need none at all, whereas Spark would shuffle them for a regular join on city and date.
    """
    return _pivot_sources({"pollution": [pollution], "weather": [weather]}, both_only)


def drop_spike_days(
    days: DataFrame, cities: DataFrame, registered_only: bool = False
) -> DataFrame:
    """Drop days without plausible maxima for cities flagged ``drop_spikes`` in the registry."""
    return (
        days.join(
            cities.select("city", "drop_spikes"),
            "city",
            "inner" if registered_only else "left",
        )
        .filter(~F.col("drop_spikes").eqNullSafe(True) | has_plausible_maxima())
        .drop("drop_spikes")
    )


def build_city_panel(
    sources: Mapping[str, Sequence[DataFrame]], cities: DataFrame
) -> DataFrame:
    """Return registered cities' days that have both kinds of data, filtered for spikes and with calendar columns.

    ``sources`` lists each kind's daily tables in priority order; the first that has a day supplies its whole row.
    All tables are unioned, so source selection and the join share one pass and one shuffle.
    """
    return add_calendar_columns(
        drop_spike_days(_pivot_sources(sources), cities, registered_only=True)
    )
