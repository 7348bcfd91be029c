"""Parse manually maintained wide CSV sheets (a year column, then one column per place), stored one row per file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.numeric import INTEGER_PATTERN, parse_decimal
from airshed.functions.text import split_csv_fields, split_csv_records, unquote


def parse_sheet_headers(sheets: DataFrame) -> DataFrame:
    """Return one row per sheet and ``place`` header, including sheets with no data rows."""
    header = split_csv_fields(F.get(split_csv_records(F.col("body")), 0))
    return (
        sheets.select("*", F.posexplode(header).alias("column_no", "heading"))
        .filter(F.col("column_no") > 0)
        .withColumn("place", unquote(F.col("heading")))
        .drop("body", "heading")
    )


def parse_sheet_cells(sheets: DataFrame) -> DataFrame:
    """Unpivot to one row per sheet, data line and place, with the raw ``cell`` and its numeric value in ``figure``.

    Columns other than ``body`` are passed through. Lines without an integer year are skipped.
    Lines are repartitioned first to spread large sheets across tasks.
    """
    passthrough_columns = [name for name in sheets.columns if name != "body"]
    year = F.trim(unquote(F.get("fields", 0)))
    lines = (
        sheets.select(
            *passthrough_columns, split_csv_records(F.col("body")).alias("records")
        )
        .withColumn(
            "header", F.transform(split_csv_fields(F.get("records", 0)), unquote)
        )
        .select(
            *passthrough_columns,
            "header",
            F.posexplode_outer("records").alias("line_no", "record")
        )
        .filter(F.col("line_no") > 0)
        .repartition(*passthrough_columns, "line_no")
        .withColumn("fields", split_csv_fields(F.col("record")))
        .withColumn("year", F.when(year.rlike(INTEGER_PATTERN), year.try_cast("int")))
        .filter(F.col("year").isNotNull())
    )
    header_field_pairs = F.posexplode(F.arrays_zip("header", "fields")).alias(
        "column_no", "pair"
    )
    return (
        lines.select(*passthrough_columns, "line_no", "year", header_field_pairs)
        .filter((F.col("column_no") > 0) & F.col("pair.header").isNotNull())
        .withColumns(
            {"place": F.col("pair.header"), "cell": unquote(F.col("pair.fields"))}
        )
        .withColumn("figure", parse_decimal(F.trim("cell")))
        .drop("pair")
    )


def find_non_numeric_cells(cells: DataFrame) -> DataFrame:
    """Return the non-blank cells that could not be parsed as numbers."""
    return cells.filter(F.col("figure").isNull() & (F.trim("cell") != "")).drop(
        "figure"
    )
