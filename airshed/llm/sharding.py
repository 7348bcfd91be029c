"""Balanced, stable assignment of documents to shards using consistent hashing.

Implements Maglev hashing (Eisenbud et al., NSDI 2016). Each shard has its own permutation of the slots in a
prime-sized lookup table, and shards claim their next free slot in round-robin order. Slot counts therefore
differ by at most one, and few documents are reassigned when a shard is added or removed.
"""

import math
from collections.abc import Sequence
from itertools import cycle, islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.frames import join_results

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 2**20


def make_shard_names(num_shards: int) -> list[str]:
    """Generate shard names that remain stable when more shards are added."""
    return [f"shard-{shard_index:05d}" for shard_index in range(num_shards)]


def build_lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[str]:
    """Build the slot-to-shard lookup table. The result is independent of the order of ``shards``."""
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(
            f"The table size must be a prime up to {MAX_TABLE_SIZE}, not {size}."
        )
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError(f"Name between 1 and {size} different shards.")

    next_slot = {
        shard: xxhash.xxh64_intdigest(shard.encode(), seed=1) % size for shard in shards
    }
    stride = {
        shard: xxhash.xxh64_intdigest(shard.encode(), seed=2) % (size - 1) + 1
        for shard in shards
    }
    slot_to_shard = [None] * size
    for shard in islice(cycle(sorted(shards)), size):
        while slot_to_shard[next_slot[shard]] is not None:
            next_slot[shard] = (next_slot[shard] + stride[shard]) % size
        slot_to_shard[next_slot[shard]] = shard
    return slot_to_shard


def assign_shards(
    docs: DataFrame,
    shards: Sequence[str],
    key_cols: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, broadcasting the lookup table to avoid a shuffle.

    Only ``key_cols`` are hashed, so a large source or duplicate group is distributed like any other rows.
    Rows with equal keys, including nulls, go to the same shard. Long documents are never split across rows.
    """
    lookup_table = pa.table(
        {
            "slot": pa.array(range(table_size), pa.int64()),
            "shard": build_lookup_table(shards, table_size),
        }
    )
    lookup_df = F.broadcast(docs.sparkSession.createDataFrame(lookup_table))
    slot = F.pmod(F.xxhash64(*key_cols), F.lit(table_size))
    return join_results(
        docs,
        slot,
        lookup_df,
        lambda entry: {"slot": entry["slot"], "shard": entry["shard"]},
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by shard to ``path``, which must not exist yet, and read it back.

    Adaptive query execution splits large shards across tasks. Rows within each file are sorted by slot,
    which interleaves the sources.
    """
    sharded_df.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
