"""Change detection and merge helpers for stored and incoming daily records."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.domain import CITY_DAY
from airshed.operators.skew import sort_merge_join
from airshed.runtime import estimate_measurement_partitions, repartition_if_large


def union_by_kind(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union daily tables by column name, tagging each row with its ``kind``. Missing measures are null."""
    tagged_dfs = (
        daily_df.select(F.lit(kind).alias("kind"), "*")
        for kind, daily_df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def _join_days(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join two daily tables on city and date, sizing the partition count for the larger one."""
    n_partitions = max(
        estimate_measurement_partitions(left), estimate_measurement_partitions(right)
    )
    return sort_merge_join(
        repartition_if_large(left, CITY_DAY, n_partitions),
        repartition_if_large(right, CITY_DAY, n_partitions),
        CITY_DAY,
        how,
    )


def find_missing_days(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the incoming rows whose city and date are not in the store."""
    # Spark would push an anti-join below the repartition and run it at the session's lower parallelism.
    stored_keys_df = stored_df.select(*CITY_DAY, F.lit(True).alias("_stored"))
    return (
        _join_days(incoming_df, stored_keys_df, "left")
        .filter("_stored IS NULL")
        .drop("_stored")
    )


def classify_changes(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Label each incoming row with its upsert ``action``: ``inserted``, ``updated`` or ``unchanged``."""
    value_struct = F.struct(
        *(name for name in incoming_df.columns if name not in CITY_DAY)
    )
    action = (
        F.when(F.col("_stored").isNull(), "inserted")
        .when(F.col("_stored") == value_struct, "unchanged")
        .otherwise("updated")
    )
    joined_df = _join_days(
        incoming_df, stored_df.select(*CITY_DAY, value_struct.alias("_stored")), "left"
    )
    return joined_df.withColumn("action", action).drop("_stored")


def filter_changed(changes_df: DataFrame) -> DataFrame:
    """Return the rows classified as inserted or updated."""
    return changes_df.filter(F.col("action") != "unchanged").drop("action")


def annotate_merge(merged_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Add each row's ``action`` and per-city row number ``day_no`` to the merged store."""
    return (
        repartition_if_large(
            _join_days(merged_df, changes_df.select(*CITY_DAY, "action"), "left"),
            ["city"],
        )
        .fillna("kept", ["action"])
        .withColumn(
            "day_no", F.row_number().over(Window.partitionBy("city").orderBy("date"))
        )
    )
