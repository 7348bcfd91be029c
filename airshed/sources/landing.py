"""Landing table for accepted readings, partitioned for date range queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.sources.tables import SCHEMAS
from airshed.sources.versioned import VersionedTable


class LandedReadings:
    """Readings partitioned by month of the local ``date`` and sorted by date within each file.

    Date range filters prune partitions and then row groups. The feed arrives roughly in time order,
    so each task writes only a few monthly partitions and no shuffle is needed.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{SCHEMAS['readings']}, date date, month_start date"
        self._table = VersionedTable(spark, path, schema=schema)

    def write(self, readings: DataFrame) -> DataFrame:
        """Overwrite the table with ``readings`` and return the written rows."""
        with_month_df = readings.drop("status").withColumn(
            "month_start", F.trunc("date", "month")
        )
        sorted_df = with_month_df.sortWithinPartitions("month_start", "date")
        return self._table.replace(sorted_df, partition_by=["month_start"]).drop(
            "month_start"
        )

    def read(self, date_from: date, date_to: date) -> DataFrame:
        """Return the readings with a local date between ``date_from`` and ``date_to``, inclusive."""
        month_filter = F.col("month_start").between(date_from.replace(day=1), date_to)
        return (
            self._table.read()
            .filter(month_filter & F.col("date").between(date_from, date_to))
            .drop("month_start")
        )
