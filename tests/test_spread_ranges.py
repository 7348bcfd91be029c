"""Test that range joins repartition a large history without changing the result."""

import pytest

from airshed.operators import events, skew
from airshed.plans import inputs
from airshed.sources.tables import Tables
from tests.support import assert_repartitions_large_input


@pytest.mark.parametrize(
    "max_group_rows", [skew.MAX_GROUP_ROWS, 1], ids=["plain", "salted"]
)
def test_event_range_join_repartitions_large_input(
    spark, sample, monkeypatch, max_group_rows
):
    monkeypatch.setattr(skew, "MAX_GROUP_ROWS", max_group_rows)
    tables = Tables(spark, sample)
    duplicated_events_df = tables["event_windows"].union(tables["event_windows"])
    assert_repartitions_large_input(
        lambda: events.build_event_study_days(
            duplicated_events_df, inputs.joined_days(tables)
        )
    )
