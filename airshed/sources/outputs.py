"""Read and write the named tables in a job's output folder."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airshed.runtime import run_in_parallel, new_work_folder
from airshed.sources.versioned import VersionedTable


class Outputs:
    """Versioned tables under ``folder``, which defaults to a new subfolder of the cluster's shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or new_work_folder(spark))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self, name: str, key: Sequence[str] = (), newest_by: Sequence[str] = ()
    ) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name), key, newest_by)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return the written rows."""
        return self.table(name).replace(df)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently."""
        actions = (partial(self.write, name, df) for name, df in tables.items())
        return dict(zip(tables, run_in_parallel(self.spark, *actions)))

    def once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return a table, building and writing it only if no previous run has committed it."""
        table = self.table(name)
        return table.read() if table.exists() else table.replace(build())

    def all_once(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Call ``once`` for several independent tables concurrently."""
        actions = (partial(self.once, name, build) for name, build in builders.items())
        return dict(zip(builders, run_in_parallel(self.spark, *actions)))

    def working_copy(
        self,
        name: str,
        initial_df: DataFrame,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
    ) -> VersionedTable:
        """Open a table, initialising it from ``initial_df`` if absent. Changes from previous runs are preserved."""
        table = self.table(name, key, newest_by)
        if not table.exists():
            table.replace(initial_df)
        return table
