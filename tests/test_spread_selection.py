"""Test that a large training set is repartitioned for cross-validation without changing the result."""

import re
from unittest import mock

from airshed.plans import modelling
from airshed.sources.outputs import Outputs
from tests.support import simulate_large_input, assert_same_rows, get_shuffle_partitions

SHUFFLE_PATTERN = (
    r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\((.*), (\d+)\)"
)


def test_model_selection_repartitions_large_input_by_city(
    spark, sample, tmp_path, capsys
):
    small_outputs, large_outputs = (
        Outputs(spark, tmp_path / name) for name in ("small", "large")
    )
    expected_df = modelling.model_selection(spark, sample, small_outputs.folder)
    with simulate_large_input(), mock.patch.object(
        modelling, "checkpoint", wraps=modelling.checkpoint
    ) as checkpoint_spy:
        assert_same_rows(
            modelling.model_selection(spark, sample, large_outputs.folder),
            expected_df,
            atol=0,
            rtol=0,
        )
    for name in ("selected_coefficients", "unselected_cities"):
        assert_same_rows(
            large_outputs.read(name), small_outputs.read(name), atol=0, rtol=0
        )

    (scores_df,) = checkpoint_spy.call_args.args
    scores_df.explain("formatted")
    shuffles = re.findall(SHUFFLE_PATTERN, capsys.readouterr().out)
    assert min(
        int(num_partitions)
        for columns, _, num_partitions in shuffles
        if "date#" in columns
    ) > get_shuffle_partitions(spark)
    assert {re.sub(r"#\d+", "", key) for _, key, _ in shuffles} == {"city"}
