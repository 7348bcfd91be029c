"""Task sizing accounts for measurements being many times larger in memory than on disk."""

from collections.abc import Callable
from pathlib import Path
from uuid import uuid4

import pytest

from airshed import runtime
from airshed.streaming import operators

STORES = ["pollution_store", "weather_store"]
FEEDS = ["readings", "weather_feed"]


def get_stage_task_counts(spark, action: Callable[[], object]) -> set[int]:
    """Return the distinct task counts of the stages that an action submits from any thread."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def run_marker_stage() -> int:
        sc.setLocalProperty("spark.jobGroup.id", job_group_id := uuid4().hex)
        spark.range(1, numPartitions=1).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
        return tracker.getJobInfo(tracker.getJobIdsForGroup(job_group_id)[0]).stageIds[
            0
        ]

    start_stage_id = run_marker_stage()
    action()
    return {
        stage.numTasks
        for stage in map(
            tracker.getStageInfo, range(start_stage_id + 1, run_marker_stage())
        )
        if stage
    }


def test_sparse_hours_are_partitioned_by_expanded_window_count(spark, monkeypatch):
    monkeypatch.setattr(runtime, "TASK_ROWS", 240)
    noon_expr = "timestamp_seconds(id * 86400 + 43200) AS ts_utc"
    readings_df = spark.range(200).selectExpr(
        "string(id % 2) AS city", noon_expr, "'pm10' AS parameter", "50D AS value"
    )
    hourly_df = operators.hourly_totals(readings_df)
    windows_df = operators.find_exceedance_windows(
        hourly_df, operators.get_affected_window_days(hourly_df)
    )
    partition_sizes = (
        windows_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        sum(row["count"] for row in partition_sizes) == 200 * 24
        and len(partition_sizes) >= 20
    )
