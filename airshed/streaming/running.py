"""Helpers for running streaming queries that write to versioned tables."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.runtime import checkpoint
from airshed.sources.sweeping import VersionCleaner
from airshed.sources.versioned import VersionedTable

# Late data is always accepted, so state is never evicted. Use RocksDB to keep it on disk instead of the heap.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
BATCHES_PER_SWEEP = 10

Step = Callable[[DataFrame], DataFrame]
Match = Callable[[DataFrame, DataFrame], DataFrame]


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the Spark settings that the user has not already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_foreach_batch(
    table: VersionedTable,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    state_partitions: int = 0,
    auxiliary_tables: Sequence[VersionedTable] = (),
) -> DataFrame:
    """Call ``process_batch`` with each available micro-batch and its ID, then return the contents of ``table``.

    The checkpoint is stored next to the table, so the next run resumes where this one stopped. Its first
    batch may be a replay. For a stateful query, ``state_partitions`` is fixed for the life of the checkpoint.
    Superseded versions that this run wrote to ``table`` and ``auxiliary_tables`` are deleted every few batches.
    """
    spark = table.spark
    cleaners = [VersionCleaner(target) for target in (table, *auxiliary_tables)]

    def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, batch_id)
        if (batch_id + 1) % BATCHES_PER_SWEEP == 0:
            for cleaner in cleaners:
                cleaner.sweep()

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_and_clean_up)
        .trigger(availableNow=True)
    )
    shuffle_settings = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    # A query copies the session configuration at startup.
    with _temporary_conf_defaults(spark, STREAM_SETTINGS | shuffle_settings):
        query = writer.option("checkpointLocation", f"{table.path}_checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        process_batch(spark.createDataFrame([], stream.schema), -1)
    return table.read()


def run_incremental_aggregation(
    table: VersionedTable,
    stream: DataFrame,
    aggregate: Step,
    merge: Step,
    find_matches: Match | None = None,
) -> DataFrame:
    """Incrementally aggregate a stream, using ``table`` as the only state, and return the result.

    Each batch is aggregated separately, then ``merge`` combines it with only the stored rows that share its keys.
    If merging changes keys, ``find_matches`` selects the stored rows to merge with the batch aggregate, and their
    old keys are deleted. Rows record their last batch ID in ``batch``, so a replayed batch is not counted twice.
    """
    may_be_replay = True

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal may_be_replay
        aggregated_df, superseded_df = aggregate(batch_df), None
        if table.exists():
            if (
                may_be_replay
                and not table.read().filter(F.col("batch") == batch_id).isEmpty()
            ):
                return
            aggregated_df = checkpoint(aggregated_df)
            if find_matches is None:
                stored_df = table.rows_of(aggregated_df.select(table.key))
            else:
                stored_df = superseded_df = checkpoint(
                    find_matches(table.read(), aggregated_df)
                )
            aggregated_df = merge(aggregated_df.unionByName(stored_df.drop("batch")))
        table.upsert(
            aggregated_df.withColumn("batch", F.lit(batch_id).cast("long")),
            superseded_df,
        )
        may_be_replay = False

    return run_foreach_batch(table, stream, merge_batch).drop("batch")
