"""Numeric expressions for null handling, parsing and formatting."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
INTEGER_PATTERN = r"^[+-]?\d{1,18}\z"

# Enough optional digits to format any double without scientific notation.
PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 339


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column, since Spark treats NaN as greater than any threshold."""
    return df.selectExpr(
        *(
            (
                f"nanvl(`{name}`, CAST(NULL AS DOUBLE)) AS `{name}`"
                if dtype == "double"
                else f"`{name}`"
            )
            for name, dtype in df.dtypes
        )
    )


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinite values. Uses plain comparisons to allow Parquet predicate pushdown."""
    return (number > -math.inf) & (number < math.inf)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def clamp(number: Column, low: Column, high: Column) -> Column:
    """Clamp ``number`` between ``low`` and ``high``, preserving nulls."""
    return F.when(number < low, low).when(number > high, high).otherwise(number)


def round_for_comparison(mean: Column) -> Column:
    """Round a computed mean to six decimals so that summation order cannot affect a comparison."""
    return F.round(mean, 6)


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def has_multiple_values(number: Column) -> Column:
    """Return an aggregate expression that checks for at least two distinct values."""
    return F.min(number) < F.max(number)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number, or return null. Stricter than a cast, which accepts ``NaN`` and ``1d``."""
    number = F.when(text.rlike(DECIMAL_PATTERN), text).cast("double")
    return F.when(F.abs(number) < math.inf, number)


def decimal_text(number: Column) -> Column:
    """Format a double as a decimal string that round-trips exactly, without scientific notation."""
    return F.call_function("format_number", number, F.lit(PLAIN_DECIMAL_FORMAT))
