"""Streaming sources for the input tables."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.runtime import checkpoint
from airshed.sources.folders import is_folder
from airshed.sources.tables import Tables
from airshed.sources.versioned import (
    MARK_SUCCESS,
    VersionedTable,
    list_committed_versions,
    next_version,
)

MAX_FILES_PER_BATCH = 10_000
MAX_ROWS_PER_DELIVERY = 125_000


def _find_undelivered_rows(feed: DataFrame, delivered_df: DataFrame) -> DataFrame:
    """Return the feed's new rows, preserving duplicates. The feed must be append-only."""
    fingerprint = [
        F.count("*"),
        F.sum(F.xxhash64(*feed.columns).cast("decimal(38, 0)")),
    ]
    if feed.agg(*fingerprint).first() == delivered_df.agg(*fingerprint).first():
        return feed.limit(0)
    new_df = checkpoint(feed.exceptAll(delivered_df))
    if delivered_df.count() + new_df.count() != feed.count():
        raise ValueError(
            "Rows that were already streamed have left the feed. Start again in a new output folder."
        )
    return new_df


def _deliver_new_rows(feed: DataFrame, folder: str, batches: int) -> str:
    """Stage the feed's new rows as files in ``folder`` and return a glob matching all committed versions."""
    spark = feed.sparkSession

    def build_committed_glob() -> str:
        return f"{folder}/version={{{','.join(map(str, list_committed_versions(spark, folder)))}}}"

    is_initial_load = not list_committed_versions(spark, folder)
    new_df = (
        feed
        if is_initial_load
        else _find_undelivered_rows(
            feed, spark.read.schema(feed.schema).parquet(build_committed_glob())
        )
    )
    if (n_rows := new_df.count()) or is_initial_load:
        rows_per_file = min(math.ceil(n_rows / batches), MAX_ROWS_PER_DELIVERY)
        writer = new_df.write.options(**MARK_SUCCESS, maxRecordsPerFile=rows_per_file)
        writer.parquet(f"{folder}/version={next_version(spark, folder)}")
    return build_committed_glob()


def read_stream(
    tables: Tables,
    name: str,
    columns: Sequence[str],
    target: VersionedTable,
    batches: int,
) -> DataFrame:
    """Stream a table's columns with their declared types, splitting existing data into ``batches`` micro-batches.

    A directory is streamed in place, and later runs pick up newly added files. Spark cannot stream a
    single file, so its rows are split, in their original order, into staging files next to the
    ``target`` table. Later runs stage only the rows added to the file since.
    """
    df = tables[name].select(*columns)
    path = tables.path(name)
    if not is_folder(tables.spark, path):
        path = _deliver_new_rows(df, f"{target.path}_deliveries/{name}", batches)
        df = tables.spark.read.schema(df.schema).parquet(path)
    files_per_batch = min(
        max(1, math.ceil(len(df.inputFiles()) / batches)), MAX_FILES_PER_BATCH
    )
    reader = tables.spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default Spark skips files more than a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)
