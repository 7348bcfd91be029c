"""Test helpers for comparing results and inspecting job output."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airshed.sources.tables import SCHEMAS
from airshed.sources.versioned import VersionedTable
from airshed.statements import render_statement


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        # Parquet statistics exclude NaN, so DuckDB would wrongly infer that a column has no NaN values.
        conn.execute("SET disabled_optimizers = 'statistics_propagation'")
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return conn.sql(sql).to_arrow_table()


def run_statement(data_dir: str, statement_name: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB and return the result."""
    return run_sql(data_dir, render_statement(statement_name))


def _sort_rows(df: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    if isinstance(df, DataFrame):
        df = df.toArrow()
    if isinstance(df, pa.Table):
        df = df.to_pandas(integer_object_nulls=True)
    sort_columns = sorted(df.columns, key=lambda name: df[name].dtype.kind == "f")
    return df.sort_values(sort_columns, ignore_index=True)


def assert_same_rows(actual, expected, atol: float = 1e-9, rtol: float = 1e-9) -> None:
    """Assert that columns and rows match, ignoring row order. Tolerances apply only to floating-point columns."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    for name in actual.columns if len(actual) else ():
        if actual[name].dtype.kind == "f":
            np.testing.assert_allclose(
                actual[name], expected[name].astype(float), rtol, atol, err_msg=name
            )
        else:
            pd.testing.assert_series_equal(
                actual[name], expected[name], check_dtype=False, check_exact=True
            )


def assert_matches_statement(
    result_df: DataFrame, data_dir: str, statement_name: str
) -> None:
    actual = result_df.toArrow()
    expected = run_statement(data_dir, statement_name)
    assert actual.schema.types == expected.schema.types
    assert [column.null_count for column in actual.columns] == [
        column.null_count for column in expected.columns
    ]
    assert_same_rows(actual, expected)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_file_mtimes(folder) -> dict[str, int]:
    """Map each file under ``folder``, recursively, to its modification time in nanoseconds."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def get_physical_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def simulate_large_input():
    """Return a context manager that patches task sizing so any input file requires 24 tasks."""
    return mock.patch.multiple("airshed.runtime", TASK_BYTES=1, MAX_TASKS=24)


def assert_repartitions_large_input(build_df: Callable[[], DataFrame]) -> None:
    """Assert that on large input, ``build_df`` returns the same rows in more partitions than the session default."""
    expected_df = build_df()
    with simulate_large_input():
        actual_df = build_df()
    assert_same_rows(actual_df, expected_df, atol=0, rtol=0)
    partition_ids = (
        actual_df.selectExpr("*", "spark_partition_id() AS task")
        .toArrow()["task"]
        .unique()
    )
    assert len(partition_ids) > get_shuffle_partitions(actual_df.sparkSession)


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""


@contextmanager
def stopping(
    table_name: str, at_write: int = 1, after_writing: bool = False
) -> Iterator[None]:
    """Raise ``SimulatedCrash`` just before or just after a job's nth write to a table."""
    original_write = VersionedTable._write
    write_counter = itertools.count(1)

    def write_or_crash(table, *args, **kwargs):
        should_crash = (
            table.path.endswith(table_name) and next(write_counter) == at_write
        )
        result = (
            original_write(table, *args, **kwargs)
            if after_writing or not should_crash
            else None
        )
        if should_crash:
            raise SimulatedCrash(table_name)
        return result

    with mock.patch.object(VersionedTable, "_write", write_or_crash):
        yield
