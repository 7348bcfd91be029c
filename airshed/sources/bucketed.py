"""Bucketed copies of both daily stores, for shuffle-free joins and aggregations by city.

The stores are shuffled once on write, so downstream jobs read a city's pollution and weather rows
in a single task. Each bucket is one plain Parquet file, sorted by city and date::

    bucketed_stores/version=1/pollution_store_in_64
    bucketed_stores/version=1/weather_store_in_64

Spark keeps bucketing metadata only in its catalog. The bucket count is encoded in the folder name so that any
session can re-register the tables without a persistent metastore.
"""

import re
from collections.abc import Mapping
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from airshed.runtime import run_in_parallel
from airshed.sources.folders import glob, qualify_path
from airshed.sources.versioned import MARK_SUCCESS, next_version

STORES = ("pollution_store", "weather_store")


def _table_name(location: str) -> str:
    return f"airshed_{sha256(location.encode()).hexdigest()[:24]}"


def _parse_bucket_count(location: str) -> int:
    return int(location.rpartition("_in_")[2])


class BucketedStores:
    """Versioned bucketed stores under ``folder``. Reads use the latest version with both stores committed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = qualify_path(spark, f"{folder}/bucketed_stores")

    def write(self, stores: Mapping[str, DataFrame], buckets: int) -> None:
        """Write a new version of both stores, keyed by table name. Rows already bucketed are not reshuffled."""
        version_path = f"{self.path}/version={next_version(self.spark, self.path)}"

        def write_store(name: str) -> None:
            location = f"{version_path}/{name}_in_{buckets}"
            # Repartitioning and bucketing use the same hash function, so each task writes a single file.
            writer = (
                stores[name]
                .repartition(buckets, "city")
                .write.bucketBy(buckets, "city")
                .sortBy("city", "date")
            )
            self.spark.sql(f"DROP TABLE IF EXISTS {_table_name(location)}")
            writer.saveAsTable(
                _table_name(location), "parquet", path=location, **MARK_SUCCESS
            )

        run_in_parallel(self.spark, *(partial(write_store, name) for name in STORES))

    def _finished_copies(self) -> list[dict[str, str]]:
        versions = {}
        for marker in glob(self.spark, f"{self.path}/version=*/*_in_*/_SUCCESS"):
            location, version, name = re.fullmatch(
                r"(.*/version=(\d+)/(\w+)_in_\d+)/_SUCCESS", marker
            ).groups()
            versions.setdefault(int(version), {})[name] = location
        return [
            locations
            for _, locations in sorted(versions.items())
            if set(locations) == set(STORES)
        ]

    def _locations(self) -> dict[str, str]:
        if not (committed_versions := self._finished_copies()):
            raise FileNotFoundError(
                f"{self.path} holds no finished copy of both stores."
            )
        return committed_versions[-1]

    def exists(self) -> bool:
        return bool(self._finished_copies())

    def buckets(self) -> int:
        return _parse_bucket_count(self._locations()[STORES[0]])

    def read(self, name: str, schema: str) -> DataFrame:
        location = self._locations()[name]
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_table_name(location)} ({schema}) USING parquet CLUSTERED BY (city)"
            f" SORTED BY (city, date) INTO {_parse_bucket_count(location)} BUCKETS LOCATION '{escaped_location}'"
        )
        return self.spark.table(_table_name(location))
