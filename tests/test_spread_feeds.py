"""Test that a large feed is repartitioned for daily deduplication without changing the result."""

from airshed.plans import inputs
from airshed.sources.tables import Tables
from tests.support import assert_repartitions_large_input


def test_feed_deduplication_repartitions_large_input(spark, sample):
    assert_repartitions_large_input(
        lambda: inputs.load_feed_days(Tables(spark, sample), "weather")
    )
