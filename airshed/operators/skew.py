"""Joins, aggregations and running totals for data with heavily skewed keys."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.runtime import checkpoint, can_broadcast, repartition_if_large

MAX_GROUP_ROWS = 100_000
MAX_HOT_KEYS = 100_000

SummaryFn = Callable[[DataFrame], DataFrame]


def sort_merge_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join of two growing inputs, even if compression makes one look small enough to broadcast."""
    return left.join(right.hint("merge"), list(on), how)


def _salts(key_sizes_df: DataFrame, on: Sequence[str], max_key_rows: int) -> DataFrame:
    """Compute the number of salt buckets for each key whose ``size`` exceeds ``max_key_rows``.

    The result has at most ``MAX_HOT_KEYS`` (key hash, bucket count) rows, so it is safe to broadcast. Any key
    outside the largest ``MAX_HOT_KEYS`` has too small a share of the rows to cause a straggler task.
    """
    hot_key_groups = key_sizes_df.filter(F.col("size") > max_key_rows).groupBy(
        F.xxhash64(*on).alias("_key")
    )
    salts_df = hot_key_groups.agg(F.ceil(F.max("size") / max_key_rows).alias("_salts"))
    return salts_df.orderBy(F.desc("_salts"), "_key").limit(MAX_HOT_KEYS)


def _salt_hot_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str], salts_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt hot keys in ``left`` by row hash, and replicate only the hot-key rows of ``right`` to each salt bucket."""
    if left.select(*on).dtypes != right.select(*on).dtypes:
        raise TypeError(
            "Hot keys are known by their hash, so both sides must give them the same types."
        )

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        joined_df = rows.join(
            F.broadcast(salts_df), F.xxhash64(*on) == F.col("_key"), "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_key", "_salts")

    n_buckets = F.coalesce("_salts", F.lit(1))
    row_salt = F.when(
        n_buckets > 1, F.pmod(F.xxhash64(F.to_json(F.struct("*"))), n_buckets)
    ).otherwise(0)
    return with_salt(left, row_salt), with_salt(
        right, F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_key_rows: int | None = None,
    tasks: int = 1,
) -> DataFrame:
    """Inner- or left-join two large DataFrames, counting rows per key in ``left`` and salting only the hot keys.

    The join uses ``tasks`` partitions if that exceeds the session default.
    """
    key_sizes_df = left.groupBy(*on).agg(F.count("*").alias("size"))
    salts_df = checkpoint(_salts(key_sizes_df, on, max_key_rows or MAX_GROUP_ROWS))

    def repartition_and_join(
        dfs: Sequence[DataFrame], join_keys: Sequence[str]
    ) -> DataFrame:
        return sort_merge_join(
            *(repartition_if_large(df, join_keys, tasks) for df in dfs), join_keys, how
        )

    if salts_df.isEmpty():
        return repartition_and_join((left, right), on)
    return repartition_and_join(
        _salt_hot_keys(left, right, on, salts_df), [*on, "_salt"]
    ).drop("_salt")


def join_groups(
    rows: DataFrame, groups: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``salted_join``, using the precomputed ``size`` row counts in ``groups`` (one row per group)."""
    salted_df, replicated_df = _salt_hot_keys(
        rows, groups, on, _salts(groups, on, MAX_GROUP_ROWS)
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


class LookupTable:
    """A static lookup table for joins with large, skewed inputs, materialised and sized once.

    A small table is broadcast to avoid shuffling the input. A larger one falls back to a salted join.
    """

    def __init__(self, table: DataFrame):
        self.table = checkpoint(table)
        size_bytes = (
            self.table.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0]
            or 0
        )
        self.is_empty = size_bytes == 0
        self.is_broadcast = can_broadcast(table.sparkSession, size_bytes)

    def join(self, rows: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Join ``rows`` (the left side) to this table with an inner, left outer, left semi or left anti join."""
        if self.is_broadcast:
            return rows.join(F.broadcast(self.table), list(on), how)
        return salted_join(rows, self.table, on, how)


def summarise_values(
    rows: DataFrame,
    keys: Sequence[str],
    small_group_fn: SummaryFn,
    large_group_fn: SummaryFn,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Summarise ``value`` per group, choosing between two equivalent functions by group cardinality.

    The input, optionally weighted by a ``count`` column, is read once and reduced to counts per distinct value.
    Both functions receive the keys, ``value`` and ``count``. ``small_group_fn`` may process a group in a single
    task, as its groups have at most ``max_group_rows`` rows. ``large_group_fn`` receives the remaining groups and
    must distribute them across the cluster.
    """
    count_expr = F.sum("count") if "count" in rows.columns else F.count("*")
    counts_df = checkpoint(rows.groupBy(*keys, "value").agg(count_expr.alias("count")))
    hot_keys = LookupTable(
        counts_df.groupBy(*keys)
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > max_group_rows)
    )
    if hot_keys.is_empty:
        return small_group_fn(counts_df)
    return small_group_fn(hot_keys.join(counts_df, keys, "left_anti")).unionByName(
        large_group_fn(hot_keys.join(counts_df, keys, "left_semi"))
    )


def with_running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Column,
    weights: Mapping[str, Column],
) -> DataFrame:
    """Add an inclusive running total ``<name>_so_far`` and a group total ``<name>_total`` for each weight.

    A plain window would sort an entire group in one task. Instead, rows are range-partitioned and summed within
    each partition, and only the partition subtotals are combined to compute offsets. ``order_by`` must be unique
    within a group.
    """
    partitioned_df = checkpoint(
        rows.repartitionByRange(*group, order_by).withColumns(
            {"_group": F.struct(F.lit(0), *group), "_slice": F.spark_partition_id()}
        )
    )
    group_window = Window.partitionBy("_group")
    offset_window = group_window.orderBy("_slice")
    partition_window = Window.partitionBy("_group", "_slice").orderBy(order_by)

    subtotals_df = partitioned_df.groupBy("_group", "_slice").agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    offsets_df = subtotals_df.select(
        "_group",
        "_slice",
        *(
            (F.sum(name).over(offset_window) - F.col(name)).alias(f"{name}_so_far")
            for name in weights
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in weights),
    )
    running_totals = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(weight).over(partition_window)
        for name, weight in weights.items()
    }
    return (
        partitioned_df.join(offsets_df, ["_group", "_slice"])
        .withColumns(running_totals)
        .drop("_group", "_slice")
    )
