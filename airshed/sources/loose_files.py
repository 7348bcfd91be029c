"""Load raw files into tables with one row per file."""

from pyspark.sql import DataFrame, SparkSession

# Table name -> (file glob, SQL expressions that derive the columns preceding ``body`` from the file path).
LAYOUTS = {
    "daily_files": (
        "*/*.csv",
        ("xxhash64(folder, stem) AS file_id", "folder AS kind", "stem AS city"),
    ),
    "population_sheets": ("*.csv", ("bigint(stem) AS sheet_id",)),
    "country_sheets": ("*.csv", ("stem AS metric",)),
    "geocode_responses": ("*.json", ("stem AS city",)),
}


def read_loose_files(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read each file in a table's folder as one row, with its full contents in ``body``."""
    pattern, column_exprs = LAYOUTS[table_name]
    return (
        spark.read.text(f"{folder}/{pattern}", wholetext=True)
        .selectExpr(
            "value AS body",
            "split(url_decode(replace(_metadata.file_path, '+', '%2B')), '/') AS path",
        )
        .selectExpr(
            "body",
            "element_at(path, -2) AS folder",
            "regexp_replace(element_at(path, -1), '[.][a-z]+$', '') AS stem",
        )
        .selectExpr(*column_exprs, "body")
    )
