"""Jobs that import legacy CSV exports and write the stores as CSV."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.domain import CITY_DAY, MEASURES_BY_KIND
from airshed.operators.stores import union_by_kind
from airshed.runtime import checkpoint, run_in_parallel
from airshed.sources import exports
from airshed.sources.csv_store import CsvStore
from airshed.sources.outputs import Outputs
from airshed.sources.tables import Tables


def import_daily_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the CSV exports into one typed table using each file's header. Later exports take precedence.

    Writes ``imported_pollution``, ``imported_weather`` and ``quarantined_lines``.
    """
    lines = checkpoint(
        exports.deduplicate_lines(
            exports.parse_lines(Tables(spark, data_dir)["daily_files"])
        )
    )
    valid_lines = exports.filter_valid_lines(lines)
    imported_tables = {
        f"imported_{kind}": valid_lines.filter(F.col("kind") == kind).select(
            *CITY_DAY, *measures, "file_id"
        )
        for kind, measures in MEASURES_BY_KIND.items()
    }
    Outputs(spark, output_dir).write_all(
        quarantined_lines=exports.filter_invalid_lines(lines), **imported_tables
    )
    return valid_lines


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's schema to reveal schema drift and columns with malformed values."""
    return exports.infer_schemas(Tables(spark, data_dir)["daily_files"])


def csv_store_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both stores under ``csv_store``, one file per kind and city, and return the data read back."""
    tables = Tables(spark, data_dir)
    csv_store = CsvStore(spark, Outputs(spark, output_dir).path("csv_store"))

    def write_and_read(kind: str) -> DataFrame:
        csv_store.write(kind, tables.store(kind))
        return csv_store.read(kind)

    reloaded = run_in_parallel(
        spark, *(partial(write_and_read, kind) for kind in MEASURES_BY_KIND)
    )
    return union_by_kind(dict(zip(MEASURES_BY_KIND, reloaded)))
