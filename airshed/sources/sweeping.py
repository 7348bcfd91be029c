"""Garbage-collect a long-running job's superseded folders to keep disk usage proportional to table size."""

from airshed.sources.folders import qualify_path, remove, list_subfolders
from airshed.sources.versioned import VersionedTable


class VersionCleaner:
    """Deletes superseded versions and buckets, but only those written through this ``table`` instance.

    A folder is marked in one sweep and deleted in the next, giving in-flight readers a grace period of at least
    one sweep interval. Data from previous runs or other writers is never deleted.
    """

    def __init__(self, table: VersionedTable):
        self.table = table
        self._marked: set[str] = set()

    def sweep(self) -> None:
        table = self.table
        for folder in self._marked:
            remove(table.spark, folder)
        table.written_folders = [
            folder for folder in table.written_folders if folder not in self._marked
        ]
        self._marked = self._superseded() if table.written_folders else set()

    def _superseded(self) -> set[str]:
        spark = self.table.spark
        written_folders = self.table.written_folders
        live_folders = {
            qualify_path(spark, folder) for folder in self.table.live_folders()
        }
        # Keep the latest compaction even if it has no buckets: its version tells readers which patches still apply.
        latest_per_parent = {
            version.rpartition("/")[0]: version for version in written_folders
        }.values()
        superseded = set()
        for version in written_folders:
            if qualify_path(spark, version) not in live_folders:
                buckets = set(list_subfolders(spark, version))
                should_retain = buckets & live_folders or version in latest_per_parent
                superseded |= buckets - live_folders if should_retain else {version}
        return superseded
