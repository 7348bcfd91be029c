"""Strict date parsing, UTC conversions and calendar features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
SECONDS_PER_DAY = 86_400

# 1 where the column ``date`` is a Saturday or Sunday, else 0.
IS_WEEKEND = "int(weekday(date) > 4)"


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return F.when(text.rlike(r"^(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def parse_typed_date(text: Column) -> Column:
    """Parse a date in strict ddMMyyyy or yyyy-MM-dd format, returning null if it is invalid."""
    return parse_iso_date(
        F.regexp_replace(text, r"^(\d{2})(\d{2})(\d{4})\z", "$3-$2-$1")
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_wall_clock(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def start_of_day(day: Column) -> Column:
    """Return the start of the day as a ``timestamp_ntz``."""
    return day.cast("date").cast("timestamp_ntz")


def day_count(start_date: Column, end_date: Column) -> Column:
    """Count the days from ``start_date`` to ``end_date``, inclusive."""
    return F.datediff(end_date, start_date) + 1


def add_calendar_columns(df: DataFrame) -> DataFrame:
    """Add ``month``, ``day`` (0 is Monday), ``month_string`` and ``is_weekend`` from ``date``."""
    return df.withColumns(
        {
            "month": F.month("date"),
            "day": F.weekday("date"),
            "month_string": F.element_at(F.lit(list(MONTH_NAMES)), F.month("date")),
            "is_weekend": F.expr(IS_WEEKEND),
        }
    )
