"""Input tables and their declared schemas."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.domain import MEASURES_BY_KIND
from airshed.functions.numeric import nan_to_null
from airshed.sources.bucketed import STORES, BucketedStores
from airshed.sources.folders import is_folder
from airshed.sources.loose_files import LAYOUTS, read_loose_files

DAILY_SCHEMAS = {
    kind: ", ".join(
        ["city string", "date date", *(f"{name} double" for name in measures)]
    )
    for kind, measures in MEASURES_BY_KIND.items()
}

SCHEMAS = {
    "readings": (
        "station_id bigint, city string, country_code string, latitude double, longitude double, "
        "entity string, parameter string, value double, "
        "ts_utc timestamp, ts_local timestamp_ntz, received_at timestamp"
    ),
    "stations": (
        "station_id bigint, name string, city string, country_code string, latitude double, "
        "longitude double, entity string, parameters array<string>, first_updated timestamp"
    ),
    "cities": (
        "city string, country_code string, country_place string, population_place string, "
        "drop_spikes boolean"
    ),
    "geocode_responses": "city string, body string",
    "weather_feed": (
        "city string, time date, issued_at timestamp, tavg double, tmin double, tmax double, "
        "prcp double, snow double, wdir double, wspd double, wpgt double, pres double"
    ),
    "pollution_store": DAILY_SCHEMAS["pollution"],
    "weather_store": DAILY_SCHEMAS["weather"],
    "daily_files": "file_id bigint, kind string, city string, body string",
    "population_sheets": "sheet_id bigint, body string",
    "country_sheets": "metric string, body string",
    "fetch_requests": (
        "request_id bigint, city string, kind string, date_from string, date_to string, "
        "requested_at timestamp_ntz"
    ),
    "event_windows": (
        "event_id bigint, title string, city string, event_date date, date_from date, date_to date"
    ),
}


@dataclass(frozen=True)
class Selection:
    """A data directory with optional filters on registered cities and an inclusive date range.

    The city filter applies to the registry, the stores and the weather feed. The date range applies to a
    job's historical data, not to the dates it forecasts. If ``stores_dir`` is set, the stores are read from
    the bucketed copy in that output directory.
    """

    folder: str
    cities: Sequence[str] | None = None
    first_day: date | None = None
    last_day: date | None = None
    stores_dir: str | None = None

    def of_cities(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.cities is None
            else df.filter(F.col("city").isin(list(self.cities)))
        )

    def of_days(self, df: DataFrame, date_col: Column) -> DataFrame:
        df = df if self.first_day is None else df.filter(date_col >= self.first_day)
        return df if self.last_day is None else df.filter(date_col <= self.last_day)


DataDir = str | Selection


class Tables:
    """Reader for a data directory in which each table is a Parquet file or directory named ``<name>.parquet``.

    A table with one file's contents per row may instead be a directory ``<name>`` of the raw files.
    """

    def __init__(self, spark: SparkSession, data_dir: DataDir):
        self.spark = spark
        self.selection = (
            data_dir if isinstance(data_dir, Selection) else Selection(data_dir)
        )
        self.folder = self.selection.folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema and apply the selection filters."""
        if name in LAYOUTS and is_folder(self.spark, f"{self.folder}/{name}"):
            return read_loose_files(self.spark, f"{self.folder}/{name}", name)
        if name in STORES and self.selection.stores_dir is not None:
            df = BucketedStores(self.spark, self.selection.stores_dir).read(
                name, SCHEMAS[name]
            )
        else:
            df = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        if name in STORES:
            return self.selection.of_days(self.selection.of_cities(df), F.col("date"))
        return (
            self.selection.of_cities(df) if name in ("cities", "weather_feed") else df
        )

    def store(self, kind: str) -> DataFrame:
        """Read the daily ``pollution`` or ``weather`` store, converting NaN to null."""
        return nan_to_null(self[f"{kind}_store"])

    def stores(self) -> dict[str, DataFrame]:
        """Return both daily stores, keyed by kind."""
        return {kind: self.store(kind) for kind in MEASURES_BY_KIND}

    def beside_stores(self, daily_df: DataFrame) -> DataFrame:
        """Repartition ``daily_df`` to match the stores' bucketing, if any, so joins do not shuffle the stores."""
        if self.selection.stores_dir is None:
            return daily_df
        return daily_df.repartition(
            BucketedStores(self.spark, self.selection.stores_dir).buckets(), "city"
        )
