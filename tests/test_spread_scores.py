"""Test that a large table of saved scores is repartitioned for ranking without changing the result."""

from airshed.plans import modelling
from airshed.sources.outputs import Outputs
from tests.support import simulate_large_input, assert_same_rows, get_shuffle_partitions


def test_roc_curve_computation_repartitions_large_input(spark, sample, tmp_path):
    small_outputs, large_outputs = (
        Outputs(spark, tmp_path / name) for name in ("small", "large")
    )
    expected_df = modelling.gust_model_report(spark, sample, small_outputs.folder)
    with simulate_large_input():
        assert_same_rows(
            modelling.gust_model_report(
                spark, sample, large_outputs.folder, models_dir=small_outputs.folder
            ),
            expected_df,
        )
    roc_points_df = large_outputs.read("gust_roc_points")
    assert_same_rows(roc_points_df, small_outputs.read("gust_roc_points"))
    assert len(roc_points_df.inputFiles()) > get_shuffle_partitions(spark)
