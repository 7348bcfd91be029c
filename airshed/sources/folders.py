"""Path and folder utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, pattern: str) -> list:
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return list(fs.globStatus(hadoop_path) or [])


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    return [status.getPath().toString() for status in _glob_status(spark, pattern)]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a folder."""
    return any(status.isDirectory() for status in _glob_status(spark, path))


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the fully qualified paths of the immediate subfolders of ``folder``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return [
        status.getPath().toString()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    ]


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder created by this run. The path is never expanded as a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that does not depend on the working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of all data files at or below ``path`` without opening them."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return str(
        files.selectExpr("bit_xor(xxhash64(path, length, modificationTime))").first()[0]
    )
