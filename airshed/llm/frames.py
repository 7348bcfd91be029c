"""Shared DataFrame helpers for corpus operators: checkpointing and adding result columns to documents."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.operators.skew import LookupTable
from airshed.runtime import TASK_BYTES, checkpoint, get_input_bytes

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

ResultBuilder = Callable[[Column], Mapping[str, Column]]


def stored(df: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` in the shared folder, and have Spark free the shuffles behind them at once."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return checkpoint(df.select("*"))
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint_with_broadcast_hint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if it is small enough. Otherwise, joins shuffle as usual."""
    lookup = LookupTable(df)
    return F.broadcast(lookup.table) if lookup.is_broadcast else lookup.table


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if its input files would leave at least half of them idle.

    Spark cannot split a Parquet row group, so a single task would otherwise process all texts in a small file.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        get_input_bytes(df) <= TASK_BYTES * parallelism / 2
        and 0 < len(df.inputFiles()) <= parallelism / 2
    ):
        return stored(df.repartition(parallelism))
    return df


def document_key() -> Column:
    """Build a composite key that tolerates null or duplicate IDs. Rows with the same ID and text share a key."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a name that does not collide with any column in ``df``."""
    return "_" * (max(map(len, df.columns)) + 1)


def add_result_columns(
    docs: DataFrame, value: Column, results: ResultBuilder
) -> DataFrame:
    """Compute ``value`` once per row and add the columns that ``results`` derives from it."""
    temp_col = unused_column_name(docs)
    return (
        docs.withColumn(temp_col, value)
        .withColumns(dict(results(F.col(temp_col))))
        .drop(temp_col)
    )


def join_results(
    docs: DataFrame, key: Column, lookup_df: DataFrame, results: ResultBuilder
) -> DataFrame:
    """Left join ``docs`` on ``key`` to the first column of ``lookup_df``, whose values must be unique.

    ``results`` receives the matched row as a struct (null if unmatched) and returns the columns to add.
    """
    key_col = f"{unused_column_name(docs)}key"
    match_col = f"{unused_column_name(docs)}match"
    matches = lookup_df.select(
        lookup_df[0].alias(key_col), F.struct("*").alias(match_col)
    )
    joined = docs.withColumn(key_col, key).join(matches, key_col, "left")
    return joined.withColumns(dict(results(F.col(match_col)))).drop(key_col, match_col)
