"""Daily tables stored as CSV with a header row, one file per kind and city, for spreadsheets and other tools::

    root/pollution/version=1/place=old-town-<hash>/part-*.csv

Each write creates a version. The latest committed version containing a city holds all of that city's rows.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.domain import CITY_DAY, MEASURES_BY_KIND
from airshed.functions.numeric import nan_to_null
from airshed.runtime import estimate_partitions
from airshed.sources.folders import is_folder
from airshed.sources.tables import DAILY_SCHEMAS
from airshed.sources.versioned import (
    MARK_SUCCESS,
    list_committed_versions,
    next_version,
)

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _folder_name(city: Column) -> Column:
    """Build a readable partition name that is safe on any file system. The exact name stays in the ``city`` column."""
    slug = F.substring(F.lower(F.regexp_replace(city, "[^A-Za-z0-9]+", "-")), 1, 40)
    return F.concat_ws("-", slug, F.md5(city))


@dataclass(frozen=True)
class CsvStore:
    """Versioned CSV store under ``root``, partitioned by city."""

    spark: SparkSession
    root: str

    def write(self, kind: str, days: DataFrame) -> None:
        """Overwrite the cities present in ``days``, sorting their rows by date. Other cities are unchanged."""
        folder = self._folder(kind)
        (
            nan_to_null(days.select(*CITY_DAY, *MEASURES_BY_KIND[kind]))
            .repartition(estimate_partitions(days), "city")
            .withColumn("place", _folder_name(F.col("city")))
            .sortWithinPartitions("place", "date")
            .write.options(**CSV_OPTIONS, **MARK_SUCCESS)
            .partitionBy("place")
            .csv(f"{folder}/version={next_version(self.spark, folder)}")
        )

    def read(
        self,
        kind: str,
        city: str | None = None,
        date_from: date | None = None,
        date_to: date | None = None,
    ) -> DataFrame:
        """Read an inclusive date range. A city with no file yields an empty DataFrame with the full schema."""
        df = self._all_cities(kind) if city is None else self._one_city(kind, city)
        if date_from is not None:
            df = df.filter(F.col("date") >= date_from)
        if date_to is not None:
            df = df.filter(F.col("date") <= date_to)
        # The CSV reader parses an empty city name as null.
        return df.select(*CITY_DAY, *MEASURES_BY_KIND[kind]).fillna("", ["city"])

    def _folder(self, kind: str) -> str:
        if kind not in MEASURES_BY_KIND:
            raise ValueError(
                f"Unknown kind {kind!r}: expected one of {list(MEASURES_BY_KIND)}."
            )
        return f"{self.root}/{kind}"

    def _versions(self, kind: str) -> list[str]:
        folder = self._folder(kind)
        return [
            f"{folder}/version={version}"
            for version in list_committed_versions(self.spark, folder)
        ]

    def _all_cities(self, kind: str) -> DataFrame:
        versions = self._versions(kind)
        df = self._scan(kind, versions)
        if len(versions) <= 1:
            return df
        version_window = Window.partitionBy("place").orderBy(F.desc("version"))
        return df.withColumn("age", F.rank().over(version_window)).filter("age = 1")

    def _one_city(self, kind: str, city: str) -> DataFrame:
        """Read the city's latest partition directly to avoid listing the other partitions."""
        partition_value = (
            self.spark.range(1).select(_folder_name(F.lit(city))).first()[0]
        )
        candidates = (
            f"{version}/place={partition_value}"
            for version in reversed(self._versions(kind))
        )
        latest_folder = next(
            (folder for folder in candidates if is_folder(self.spark, folder)), None
        )
        return self._scan(kind, [latest_folder] if latest_folder else [])

    def _scan(self, kind: str, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], DAILY_SCHEMAS[kind])
        reader = self.spark.read.options(
            **CSV_OPTIONS, multiLine=True, basePath=self._folder(kind)
        )
        return reader.schema(f"{DAILY_SCHEMAS[kind]}, version long, place string").csv(
            folders
        )
