"""Parse legacy CSV exports, stored as one row per file.

Column layouts vary between files, but Spark's CSV reader applies a single schema by position. File
bodies are therefore exploded into lines, and each line is parsed using its own file's header.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.domain import MEASURES
from airshed.functions.dates import parse_iso_date
from airshed.functions.numeric import INTEGER_PATTERN, parse_decimal
from airshed.runtime import estimate_partitions

LINES_PER_BLOCK = 1_000


def _fields(line: Column) -> Column:
    return F.split(line, ",")


def _parse_header() -> Column:
    """Return the trimmed column names from a file's first non-empty line."""
    first_line = F.regexp_extract("body", r"\A(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)", 1)
    return F.transform(_fields(first_line), lambda name: F.trim(name))


def _explode_data_lines(files: DataFrame) -> DataFrame:
    """Explode ``body`` into ``line_no`` and ``line``, repartitioned by block to spread large files across tasks."""
    leading_newlines = F.regexp_extract("body", r"\A(?:\r?\n)*+", 0)
    lines = F.split(F.replace(F.col("body"), F.lit("\r\n"), F.lit("\n")), "\n")
    return (
        files.withColumn("header_index", F.regexp_count(leading_newlines, F.lit("\n")))
        .select("*", F.posexplode(lines).alias("index", "line"))
        .filter((F.col("index") > F.col("header_index")) & (F.col("line") != ""))
        .withColumn("line_no", F.col("index") + 1)
        .drop("body", "index", "header_index")
        .repartition(
            estimate_partitions(files),
            "file_id",
            F.floor(F.col("line_no") / LINES_PER_BLOCK),
        )
    )


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse each data line into a typed date and measures. Invalid lines get a ``reason`` and keep their raw text."""

    def find_column_index(name: Column) -> Column:
        return F.array_position("names", name).cast("int") - 1

    column_names = F.transform(_parse_header(), lambda name: F.lower(name))
    layouts = files.withColumn("names", column_names).select(
        *files.columns,
        F.size("names").alias("width"),
        find_column_index(F.lit("date")).alias("date_index"),
        F.transform(F.lit(list(MEASURES)), find_column_index).alias("indexes"),
    )
    reason = (
        F.when(F.col("date_index") < 0, "no_date_column")
        .when(F.size("fields") != F.col("width"), "wrong_field_count")
        .when(F.col("date").isNull(), "bad_date")
        .when(
            F.expr(
                "array_contains(zip_with(cells, numbers, (c, n) -> c != '' AND n IS NULL), true)"
            ),
            "bad_number",
        )
    )
    measure_exprs = (
        f"numbers[{index}] AS {name}" for index, name in enumerate(MEASURES)
    )
    return (
        _explode_data_lines(layouts)
        .withColumn("fields", _fields(F.col("line")))
        .withColumn(
            "cells",
            F.transform("indexes", lambda index: F.trim(F.get("fields", index))),
        )
        .withColumn("numbers", F.transform("cells", parse_decimal))
        .withColumn("date", parse_iso_date(F.trim(F.get("fields", "date_index"))))
        .withColumn("reason", reason)
        .withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
        .selectExpr(
            "file_id",
            "kind",
            "city",
            "line_no",
            "reason",
            "line",
            "date",
            *measure_exprs,
        )
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Keep the latest valid line per kind, city and date (by file ID, then line number), plus all invalid lines."""
    invalid_line_key = F.when(
        F.col("reason").isNotNull(), F.struct("file_id", "line_no")
    )
    dedup_window = Window.partitionBy("date", "city", "kind", invalid_line_key).orderBy(
        F.desc("file_id"), F.desc("line_no")
    )
    return (
        lines.withColumn("age", F.row_number().over(dedup_window))
        .filter("age = 1")
        .drop("age")
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the valid parsed lines with all twelve measures."""
    return lines.filter("reason IS NULL").select(
        "kind", "city", "date", "file_id", *MEASURES
    )


def filter_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their file, line number and rejection reason."""
    return lines.filter("reason IS NOT NULL").select(
        "file_id", "kind", "city", "line_no", "reason", "line"
    )


def infer_schemas(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each named column in each file."""
    value = F.trim("field")
    type_checks = {
        "bigint": value.rlike(INTEGER_PATTERN),
        "double": parse_decimal(value).isNotNull(),
        "date": parse_iso_date(value).isNotNull(),
    }
    inferred_type = F.coalesce(
        *(
            F.when(F.bool_and(check), type_name)
            for type_name, check in type_checks.items()
        ),
        F.lit("string"),
    )
    column_types = (
        _explode_data_lines(
            files.select("file_id", "body", F.size(_parse_header()).alias("width"))
        )
        .filter(F.size(_fields(F.col("line"))) == F.col("width"))
        .select("file_id", F.posexplode(_fields(F.col("line"))).alias("index", "field"))
        .filter(value != "")
        .groupBy("file_id", "index")
        .agg(inferred_type.alias("data_type"), F.count("*").alias("n_values"))
    )
    return (
        files.select(
            "file_id", F.posexplode(_parse_header()).alias("index", "column_name")
        )
        .filter(F.col("column_name") != "")
        .join(column_types, ["file_id", "index"], "left")
        .fillna({"data_type": "empty", "n_values": 0})
        .withColumn("position", F.col("index") + 1)
        .select("file_id", "position", "column_name", "data_type", "n_values")
    )
