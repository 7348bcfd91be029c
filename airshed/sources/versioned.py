"""Versioned Parquet tables with atomic writes.

Overwriting Parquet in place leaves a partial table if a job is interrupted. Here every change is a
regular Spark write to a new version directory, which is committed once Spark writes ``_SUCCESS``::

    table/full/version=1                  a full snapshot, or a link to a source table
    table/patch/version=2                 rows for the keys changed since then
    table/merged/version=3/_bucket=...    compacted buckets, with their patches applied

Readers broadcast small patches. For larger ones, a bucket is compacted once its patches reach half its size,
which bounds write amplification however late or scattered the changes are. Files are never overwritten,
only the ``sweeping`` module deletes them, and a table supports one writer at a time.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airshed.functions.dates import utc_day
from airshed.functions.numeric import nan_to_null
from airshed.runtime import checkpoint, repartition_if_large
from airshed.sources.folders import compute_fingerprint, glob

MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
MAX_BROADCAST_KEYS = 100_000
MAX_PATCHES = 100
COMPACTION_RATIO = 0.5
ROWS_PER_SLICE = 20_000_000
BUCKET_FOLDER = "/_bucket="


def _list_version_numbers(spark: SparkSession, pattern: str) -> list[int]:
    return sorted(
        int(re.findall(r"/version=(\d+)", path)[-1]) for path in glob(spark, pattern)
    )


def list_committed_versions(spark: SparkSession, folder: str) -> list[int]:
    """Return the committed version numbers in ``folder``, oldest first."""
    return _list_version_numbers(spark, f"{folder}/version=*/_SUCCESS")


def next_version(spark: SparkSession, folder: str) -> int:
    """Return a version number higher than any in ``folder``, committed or not."""
    return max(_list_version_numbers(spark, f"{folder}/version=*"), default=0) + 1


def _parse_bucket_name(folder: str) -> str:
    return folder.rpartition(BUCKET_FOLDER)[2]


def _parse_slice_count(folder: str) -> int | None:
    """Parse the table's hash slice count from a bucket path. Return None for any other path."""
    return int(folder.rpartition("_of_")[2]) if BUCKET_FOLDER in folder else None


class VersionedTable:
    """A merge-on-read table in which all rows for a key come from the latest version containing that key.

    With the key ``[city, date]`` an upsert replaces days; with ``[city]`` it replaces whole cities.
    For out-of-order feeds, ``newest_by`` lists ordering columns whose highest values take precedence over version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        newest_by: Sequence[str] = (),
        schema: StructType | str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.newest_by = list(newest_by)
        self.written_folders: list[str] = []
        self._schema = schema
        self._patches_by_folders = {}
        self._sizes_by_folder = {}
        self._fingerprint = None

    def exists(self) -> bool:
        return bool(list_committed_versions(self.spark, f"{self.path}/full"))

    def live_folders(self) -> list[str]:
        """Return the current base directories, then the patch directories. All others are no longer read."""
        base_folders, patch_folders = self._layout()
        return base_folders + patch_folders

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes are not visible in the returned DataFrame."""
        return self._read_buckets(None)

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the rows that match ``keys``, scanning only the relevant buckets.

        ``keys`` must include the table's first key column and its date or timestamp key column, if any.
        """
        return self._read_buckets(keys).join(keys, keys.columns, "left_semi")

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), **options
    ) -> DataFrame:
        """Replace the table with ``df`` and return the written rows. ``options`` are passed to the writer."""
        written_df = self._write("full", df, partition_by, **options)
        self._schema = df.schema
        return written_df

    def link(self, source: str, schema: str) -> None:
        """Initialise the table as a shallow clone of a Parquet table, reading NaN as null.

        A later run raises if the files in ``source`` have changed while the clone still depends on them.
        """
        self._fingerprint = compute_fingerprint(self.spark, source)
        link_col = F.lit(True).alias(
            "_link", metadata={"source": source, "fingerprint": self._fingerprint}
        )
        self.replace(
            self.spark.read.schema(schema)
            .parquet(source)
            .limit(0)
            .select("*", link_col)
        )

    def upsert(self, df: DataFrame, cleared: DataFrame | None = None) -> DataFrame:
        """Upsert ``df`` by key and return the written rows. Keys must not be null.

        Existing rows for the keys in ``cleared`` are deleted even if ``df`` has no replacement for them.
        """
        if not self.key:
            raise ValueError(f"An upsert into {self.path} needs a key.")
        if not self.exists():
            return self.replace(df)
        patch = df.withColumn("_gone", F.lit(False))
        if cleared is not None:
            patch = patch.unionByName(
                cleared.selectExpr(*self.key, "true AS _gone"), allowMissingColumns=True
            )
        # Store the merge rule in the patch's metadata so that readers need only the table path.
        merge_metadata = {
            "key": " ".join(self.key),
            "newest_by": " ".join(self.newest_by),
        }
        written_df = self._write("patch", patch.withMetadata("_gone", merge_metadata))
        patch_folders = self._layout()[1]
        if (
            len(patch_folders) > MAX_PATCHES
            or self._patches(patch_folders)[1] > MAX_BROADCAST_KEYS
        ):
            self.compact(COMPACTION_RATIO)
        return written_df.filter("NOT _gone").drop("_gone")

    def insert_missing(self, df: DataFrame) -> DataFrame:
        """Insert and return the rows with new keys. If there are none, an existing table is left unchanged."""
        if not self.exists():
            return self.replace(df)
        missing_df = checkpoint(
            df.join(self.rows_of(df.select(self.key)), self.key, "left_anti")
        )
        if not missing_df.isEmpty():
            self.upsert(missing_df)
        return missing_df

    def compact(self, min_patch_ratio: float = 0.0) -> None:
        """Merge patches into their buckets. A bucket is one month of one hash slice of the first key column.

        Buckets whose ratio of patch rows to base rows is below ``min_patch_ratio`` are skipped, and their patch
        rows are carried over to one new patch. Compaction is therefore deferred until at least half of all
        patch rows can be merged, or there are more than ``MAX_PATCHES`` patches.
        The full table is rewritten only when it is first bucketed and each time it grows fourfold.
        """
        base_folders, patch_folders = self._layout()
        if not patch_folders:
            return
        patches, n_patch_rows = self._patches(patch_folders)
        n_slices = _parse_slice_count(base_folders[0]) or 1
        bucket_sizes = self._sizes(base_folders)
        while n_slices * ROWS_PER_SLICE < sum(bucket_sizes.values()) + n_patch_rows:
            n_slices *= 4
        bucket = self._bucket(patches, n_slices)
        version = next_version(self.spark, f"{self.path}/*")
        if n_slices != _parse_slice_count(base_folders[0]):
            return self._write_buckets("full", self.read(), patches, bucket, version)

        patch_counts = patches.groupBy(bucket).count().collect()
        eligible = {
            name: count
            for name, count in patch_counts
            if count >= min_patch_ratio * bucket_sizes.get(name, 0)
        }
        if (
            2 * sum(eligible.values()) >= n_patch_rows
            or len(patch_folders) > MAX_PATCHES
        ):
            is_eligible = bucket.isin(list(eligible))
            df = self._with_patches(
                [
                    folder
                    for folder in base_folders
                    if _parse_bucket_name(folder) in eligible
                ],
                patch_folders,
            )
            if len(eligible) < len(patch_counts):
                # Written first with a higher version. Until compaction commits, it only duplicates older patches.
                self._write(
                    "patch",
                    self._newest(patches.filter(~is_eligible)),
                    number=version + 1,
                )
            self._write_buckets(
                "merged",
                df.filter(is_eligible),
                patches.filter(is_eligible),
                bucket,
                version,
            )

    def _write_buckets(
        self,
        version_type: str,
        df: DataFrame,
        patches: DataFrame,
        bucket: Column,
        number: int,
    ) -> None:
        # A tombstone ensures that every affected bucket gets a directory, even if all its rows were deleted.
        tombstones = patches.select(bucket, F.lit(True).alias("_gone")).distinct()
        merged_df = df.select("*", bucket, F.lit(False).alias("_gone")).unionByName(
            tombstones, allowMissingColumns=True
        )
        sorted_df = merged_df.hint("rebalance", "_bucket").sortWithinPartitions(
            "_bucket", *self.key
        )
        self._write(version_type, sorted_df, ["_bucket"], number)

    def _sizes(self, base_folders: Sequence[str]) -> dict[str, int]:
        """Return the row count of each bucket. Counts are cached because bucket directories are immutable."""
        if not _parse_slice_count(base_folders[0]):
            return {"": self._scan(base_folders).count()}
        if uncached := {
            _parse_bucket_name(folder): folder
            for folder in base_folders
            if folder not in self._sizes_by_folder
        }:
            rows_per_file = (
                self.spark.read.parquet(*uncached.values())
                .groupBy("_metadata.file_path")
                .count()
            )
            counts = (
                rows_per_file.groupBy(F.regexp_extract("file_path", r"(\w+)/[^/]+$", 1))
                .sum("count")
                .collect()
            )
            self._sizes_by_folder |= {uncached[name]: count for name, count in counts}
        return {
            _parse_bucket_name(folder): self._sizes_by_folder[folder]
            for folder in base_folders
        }

    def _bucket(self, df: DataFrame, n_slices: int) -> Column:
        dtypes = dict(df.dtypes)
        date_cols = [
            utc_day(F.col(name)) if dtypes[name] == "timestamp" else F.col(name)
            for name in self.key
            if dtypes.get(name) in ("date", "timestamp")
        ]
        year_month = [F.year(date_cols[0]), F.month(date_cols[0])] if date_cols else []
        hash_slice = F.pmod(F.xxhash64(self.key[0]), F.lit(n_slices))
        return F.concat_ws("_", *year_month, hash_slice, F.lit(f"of_{n_slices}")).alias(
            "_bucket"
        )

    def _layout(self) -> tuple[list[str], list[str]]:
        """Return the latest directory per bucket (or the latest full version if unbucketed) and later patches."""
        full_versions = list_committed_versions(self.spark, f"{self.path}/full")
        if not full_versions:
            raise FileNotFoundError(f"{self.path} holds no finished version.")
        merged_versions = [
            n
            for n in list_committed_versions(self.spark, f"{self.path}/merged")
            if n > full_versions[-1]
        ]
        version_paths = [
            f"{self.path}/full/version={full_versions[-1]}",
            *(f"{self.path}/merged/version={n}" for n in merged_versions),
        ]
        folders = (
            folder
            for path in version_paths
            for folder in glob(self.spark, f"{path}{BUCKET_FOLDER}*")
        )
        buckets = {_parse_bucket_name(folder): folder for folder in folders}
        patch_versions = (
            n
            for n in list_committed_versions(self.spark, f"{self.path}/patch")
            if n > max(full_versions + merged_versions)
        )
        return list(buckets.values()) or version_paths[:1], [
            f"{self.path}/patch/version={n}" for n in patch_versions
        ]

    def _scan(self, base_folders: Sequence[str]) -> DataFrame:
        if _parse_slice_count(base_folders[0]):
            return (
                self.spark.read.parquet(*base_folders).filter("NOT _gone").drop("_gone")
            )
        df = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        ).parquet(*base_folders)
        if "_link" not in df.columns:
            return df
        link = df.schema["_link"].metadata
        self._fingerprint = self._fingerprint or compute_fingerprint(
            self.spark, link["source"]
        )
        if self._fingerprint != link.get("fingerprint"):
            raise ValueError(
                f"{link['source']} has changed under its copy {self.path}. Use a new output folder."
            )
        return nan_to_null(
            self.spark.read.schema(df.drop("_link").schema).parquet(link["source"])
        )

    def _patches(self, folders: Sequence[str]) -> tuple[DataFrame, int]:
        """Return the patch rows and their count, and load ``key`` and ``newest_by`` from their metadata."""
        if tuple(folders) not in self._patches_by_folders:
            patches = self.spark.read.option("basePath", f"{self.path}/patch").parquet(
                *folders
            )
            key, self.newest_by = (
                patches.schema["_gone"].metadata[name].split()
                for name in ("key", "newest_by")
            )
            if self.key not in ([], key):
                raise ValueError(f"{self.path} was written with the key {key}.")
            self.key = key
            self._patches_by_folders = {tuple(folders): (patches, patches.count())}
        return self._patches_by_folders[tuple(folders)]

    def _touched(
        self, base_folders: Sequence[str], keys: DataFrame | None
    ) -> Sequence[str]:
        """Prune ``base_folders`` to those that may contain ``keys``."""
        if keys is None or not (base_folders and _parse_slice_count(base_folders[0])):
            return base_folders
        bucket_names = {
            name
            for (name,) in keys.select(
                self._bucket(keys, _parse_slice_count(base_folders[0]))
            )
            .distinct()
            .collect()
        }
        return [
            folder
            for folder in base_folders
            if _parse_bucket_name(folder) in bucket_names
        ]

    def _read_buckets(self, keys: DataFrame | None) -> DataFrame:
        """Read the table. If ``keys`` is given, the result is only valid for the buckets of those keys."""
        base_folders, patch_folders = self._layout()
        matching_folders = self._touched(base_folders, keys)
        if patch_folders:
            return self._with_patches(matching_folders, patch_folders)
        return (
            self._scan(matching_folders)
            if matching_folders
            else self._scan(base_folders[:1]).limit(0)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        rank = F.rank().over(
            Window.partitionBy(self.key).orderBy(
                *map(F.desc, [*self.newest_by, "version"])
            )
        )
        return (
            repartition_if_large(df, self.key)
            .withColumn("_age", rank)
            .filter("_age = 1")
            .drop("_age", "version")
        )

    def _with_patches(
        self, base_folders: Sequence[str], patch_folders: Sequence[str]
    ) -> DataFrame:
        """Apply patches, shuffling only the rows of patched keys or, for large patches, of affected buckets."""
        patches, n_patch_rows = self._patches(patch_folders)
        if n_patch_rows > MAX_BROADCAST_KEYS or not base_folders:
            affected_folders = self._touched(base_folders, patches)
            folder_groups = affected_folders, sorted(
                set(base_folders) - set(affected_folders)
            )
            affected_df, unaffected_df = (
                self._scan(folders) if folders else None for folders in folder_groups
            )
        else:
            base_df = self._scan(base_folders)
            changed_keys = F.broadcast(patches.select(self.key))
            affected_df = (
                base_df.join(changed_keys, self.key, "left_semi")
                if self.newest_by
                else None
            )
            unaffected_df = base_df.join(changed_keys, self.key, "left_anti")
        if affected_df is not None:
            patches = affected_df.selectExpr(
                "*", "false AS _gone", "0 AS version"
            ).unionByName(patches)
        latest_df = self._newest(patches).filter("NOT _gone").drop("_gone")
        return (
            latest_df if unaffected_df is None else unaffected_df.unionByName(latest_df)
        )

    def _write(
        self,
        version_type: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        number: int = 0,
        **options,
    ) -> DataFrame:
        number = number or next_version(self.spark, f"{self.path}/*")
        folder = f"{self.path}/{version_type}/version={number}"
        writer = df.write.options(**MARK_SUCCESS, **options)
        writer.parquet(folder, partitionBy=list(partition_by) or None)
        self.written_folders.append(folder)
        return self.spark.read.schema(df.schema).parquet(folder)
