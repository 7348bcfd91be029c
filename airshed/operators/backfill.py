"""Chunked backfill of historical data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.ranges import split_into_chunks
from airshed.operators.skew import sort_merge_join


def plan_chunks(availability: DataFrame, start: date, end: date) -> DataFrame:
    """Return each city's chunks from ``start``, or its first available day if later, through ``end``."""
    first_day = F.greatest(F.lit(start), F.col("first_available").cast("date")).alias(
        "first_day"
    )
    return split_into_chunks(
        availability.select("city", first_day, F.lit(end).alias("last_day"))
    )


def assign_days_to_chunks(chunks: DataFrame, days: DataFrame) -> DataFrame:
    """Add ``chunk_no`` to ``days``, dropping rows outside their city's chunks. Assumes few chunks per city."""
    joined = sort_merge_join(days, chunks, ["city"])
    return joined.filter("chunk_from <= date AND date < chunk_to").select(
        *days.columns, "chunk_no"
    )


def compute_chunk_totals(chunks: DataFrame, loaded: DataFrame) -> DataFrame:
    """Count the readings and days loaded for each chunk, including empty chunks."""
    totals = loaded.groupBy("city", "chunk_no").agg(
        F.sum("n_readings").alias("n_readings"), F.count("*").alias("n_days")
    )
    return chunks.join(totals, ["city", "chunk_no"], "left").fillna(
        0, ["n_readings", "n_days"]
    )
