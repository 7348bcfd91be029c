"""Test that skew-aware operators return the same results as their naive equivalents."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from airshed.operators import clipping, percentiles
from airshed.operators.skew import (
    LookupTable,
    salted_join,
    join_groups,
    with_running_totals,
    summarise_values,
)
from airshed.plans import feeds
from airshed.sources.outputs import Outputs
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    settings,
    run_statement,
    collect_sorted_tuples,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_clipping_summary(readings: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for key, values in readings.groupby(clipping.SERIES_KEY)["value"]:
        inliers, passes = values, 0
        while (
            inliers.nunique() > 1
            and (
                is_outlier := (inliers - inliers.mean()).abs() > 4 * inliers.std()
            ).any()
        ):
            inliers, passes = inliers[~is_outlier], passes + 1
        rows.append(
            (
                *key,
                len(values),
                len(inliers),
                passes,
                inliers.mean(),
                inliers.min(),
                inliers.max(),
            )
        )
    return pd.DataFrame(rows, columns=[*clipping.SERIES_KEY, *clipping.SUMMARY_FIELDS])


@pytest.fixture(scope="module")
def series():
    rng = np.random.default_rng(3)
    station_values = [
        np.r_[rng.gamma(4, 5, 3_000), 400, 4_000, 1e12],
        np.r_[1e9 + rng.normal(size=200), 0.0],
        np.r_[np.full(500, 0.1), 0.2],
        rng.integers(0, 4, 60).astype(float),
        [1.0, 2.0, 900.0],
        [7.0],
    ]
    rows = [
        (station_id, "pm10", value)
        for station_id, values in enumerate(station_values)
        for value in values
    ]
    return pd.DataFrame(rows, columns=[*clipping.SERIES_KEY, "value"])


@pytest.mark.parametrize(
    "max_group_rows", [0, 100, 10_000], ids=["all large", "mixed", "all small"]
)
def test_clipping_matches_reference_for_any_group_size(spark, series, max_group_rows):
    result_df = clipping.clip_series(
        spark.createDataFrame(series), max_group_rows=max_group_rows
    )
    assert_same_rows(result_df, reference_clipping_summary(series))


@pytest.mark.parametrize(
    "max_group_rows", [0, 100, 10_000], ids=["all large", "mixed", "all small"]
)
def test_percentiles_match_pandas_for_any_group_size(spark, series, max_group_rows):
    percents = (0, 25, 50, 95, 100)
    groups = series.groupby(clipping.SERIES_KEY)["value"]
    expected_pdf = pd.DataFrame(
        {
            "n_readings": groups.size(),
            **{f"p{p}": groups.quantile(p / 100) for p in percents},
        }
    )
    with settings(spark, NO_COALESCE_CONF):
        result_df = percentiles.exact_percentiles(
            spark.createDataFrame(series), clipping.SERIES_KEY, percents, max_group_rows
        )
        assert_same_rows(result_df, expected_pdf.reset_index())


def test_clipping_job_separates_kept_and_removed_readings(spark, data_dir, tmp_path):
    expected_pdf = reference_clipping_summary(
        run_statement(data_dir, "valid_readings")
        .to_pandas()
        .query("parameter in ('pm10', 'pm25')")
    )
    assert_same_rows(
        feeds.clip_station_outliers(spark, data_dir, str(tmp_path)),
        expected_pdf.drop(columns="kept_min"),
    )
    kept_count = expected_pdf["n_kept"].sum()
    total_count = expected_pdf["n_readings"].sum()
    outcomes_df = (
        Outputs(spark, tmp_path).read("clipped_readings").groupBy("outcome").count()
    )
    assert collect_sorted_tuples(outcomes_df) == [
        ("kept", kept_count),
        ("removed", total_count - kept_count),
    ]


def test_groups_are_routed_by_size_after_pre_aggregation(spark):
    def make_summariser(label):
        return lambda counts_df: counts_df.groupBy("key").agg(
            F.lit(label).alias("way"), F.count("*"), F.sum("count")
        )

    groups = {"few": [1, 1, 2], "copies": [1, 1, 1, 2, 2], "many": [1, 1, 2, 3, 4]}
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key string, value int",
    )
    summary_df = summarise_values(
        df,
        ["key"],
        make_summariser("small"),
        make_summariser("large"),
        max_group_rows=3,
    )
    assert collect_sorted_tuples(summary_df) == [
        ("copies", "small", 2, 5),
        ("few", "small", 2, 3),
        ("many", "large", 4, 5),
    ]


@pytest.mark.parametrize("group", [[], ["key"]])
def test_running_totals_match_window_functions(spark, group):
    df = spark.range(3_000).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 50) AS key", "id % 7 AS weight"
    )
    group_window = Window.partitionBy(*group)
    expected_df = df.withColumns(
        {
            "w_so_far": F.sum("weight").over(group_window.orderBy(F.desc("id"))),
            "w_total": F.sum("weight").over(group_window),
        }
    )
    with settings(spark, NO_COALESCE_CONF):
        assert_same_rows(
            with_running_totals(df, group, F.desc("id"), {"w": F.col("weight")}),
            expected_df,
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "limit, expected", [(1_000_000, "BroadcastHashJoin"), (100, "_salt")]
)
def test_lookup_join_is_broadcast_when_small_and_salted_otherwise(
    spark, monkeypatch, limit, expected, how
):
    monkeypatch.setattr("airshed.runtime.MAX_BROADCAST_BYTES", limit)
    monkeypatch.setattr("airshed.operators.skew.MAX_GROUP_ROWS", 50)
    skewed_df = spark.range(900).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(0, 900, 2).selectExpr("id AS key", "-id AS found")
    joined_df = LookupTable(lookup_df).join(skewed_df, ["key"], how)
    assert expected in get_physical_plan(joined_df)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("broadcast_threshold", ["10MB", "-1"])
def test_salted_join_distributes_hot_key_across_partitions(spark, broadcast_threshold):
    skewed_df = spark.range(3_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 200) AS key"
    )
    days_df = spark.range(300).selectExpr("id % 150 AS key", "id AS day")
    with settings(
        spark,
        NO_COALESCE_CONF
        | {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold},
    ):
        joined_df = salted_join(skewed_df, days_df, ["key"], max_key_rows=50)
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
            skewed_df.join(days_df, "key")
        )
        hot_key_partitions = {
            partition_id
            for key, partition_id in collect_sorted_tuples(
                joined_df.select("key", F.spark_partition_id())
            )
            if key == 0
        }
    assert len(hot_key_partitions) >= 5


@pytest.mark.parametrize(
    "join",
    [
        join_groups,
        lambda df, groups_df, on, how: LookupTable(groups_df).join(df, on, how),
    ],
)
def test_hot_key_is_distributed_from_single_input_partition(spark, monkeypatch, join):
    monkeypatch.setattr("airshed.operators.skew.MAX_GROUP_ROWS", 20)
    skewed_df = spark.range(0, 900, numPartitions=1).selectExpr(
        "if(id % 3 = 0, -1, id % 200) AS key", "id"
    )
    groups_df = spark.sql("VALUES (-1L, 300), (1L, 3) AS groups(key, size)")
    with settings(
        spark, NO_COALESCE_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_df = join(skewed_df, groups_df, ["key"], "left")
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
            skewed_df.join(groups_df, "key", "left")
        )
        hot_key_partitions = {
            partition_id
            for key, partition_id in collect_sorted_tuples(
                joined_df.select("key", F.spark_partition_id())
            )
            if key == -1
        }
    assert len(hot_key_partitions) >= 5
