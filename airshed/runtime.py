"""Session set-up, the cluster's shared folder and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 64 * 2**20
TASK_BYTES = 64 * 2**20
TASK_ROWS = 1_000_000
MAX_TASKS = 100_000
# A measurement row takes about 8 bytes in Parquet, but well over 100 in memory when grouped or sorted.
MEASUREMENT_EXPANSION = 16

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with skew join optimisation enabled. The master and resources come from spark-submit."""
    options = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("airshed").config(map=options).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_folder and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_folder or tempfile.mkdtemp(prefix="airshed-"))
    return configured_folder or sc.getCheckpointDir()


def new_work_folder(spark: SparkSession) -> str:
    """An unused path inside the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/airshed-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into the shared folder, where they survive the loss of an executor."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _get_file_scans(rows: DataFrame) -> list:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the input files of ``rows``."""
    return sum(int(scan.relation().sizeInBytes()) for scan in _get_file_scans(rows))


def _clamp_partition_count(spark: SparkSession, needed: int) -> int:
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(
        int(configured) if configured else spark.sparkContext.defaultParallelism,
        min(needed, MAX_TASKS),
    )


def estimate_partitions(rows: DataFrame) -> int:
    """Estimate the partition count for expensive operations on ``rows`` from the input file size.

    The minimum is the configured shuffle partition count, or the default parallelism if that is unset.
    """
    return _clamp_partition_count(
        rows.sparkSession, get_input_bytes(rows) // TASK_BYTES
    )


def estimate_partitions_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Estimate the partition count from a row count, for rows generated after the shuffle that have no file size."""
    return _clamp_partition_count(spark, n_rows // TASK_ROWS + 1)


def estimate_measurement_partitions(rows: DataFrame) -> int:
    """Estimate the partition count for readings and daily tables from their in-memory size.

    The estimate is rounded up to a power of two so that steps differing only by a small lookup share one shuffle.
    """
    return _clamp_partition_count(
        rows.sparkSession,
        2 ** (get_input_bytes(rows) * MEASUREMENT_EXPANSION // TASK_BYTES).bit_length(),
    )


def repartition_if_large(
    rows: DataFrame, key: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Repartition ``rows`` by ``key`` for a join, aggregation or window if ``tasks`` exceeds the session default.

    ``tasks`` defaults to ``estimate_measurement_partitions``. Smaller inputs are left to AQE partition coalescing.
    """
    tasks = estimate_measurement_partitions(rows) if tasks is None else tasks
    return (
        rows.repartition(tasks, *key)
        if tasks > _clamp_partition_count(rows.sparkSession, 1)
        else rows
    )


def ensure_partitioned_by_city(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` by city for downstream steps, unless they come from tables that are already bucketed."""
    tables = (scan.catalogTable() for scan in _get_file_scans(rows))
    if any(
        table.isDefined() and table.get().bucketSpec().isDefined() for table in tables
    ):
        return rows
    return rows.repartition(estimate_measurement_partitions(rows), "city")


def can_broadcast(spark: SparkSession, size_in_bytes: int) -> bool:
    """Return whether ``size_in_bytes`` is within the broadcast limit and the session has broadcasts enabled."""
    broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return size_in_bytes <= MAX_BROADCAST_BYTES and not broadcast_disabled


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
