"""Exact prefix and length filtering for large groups of similar texts (Xiao et al., WWW 2008).

Shingles are ordered from rare to common. Two sets share nothing before their first shared shingle, so the
number remaining in each from that position bounds their overlap. Pages that share only a template have too few
shingles remaining at its first shingle, so they never become candidate pairs, however many there are.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.frames import stored
from airshed.llm.minhash import MinHashConfig, shingle_set
from airshed.llm.words import hash_words, slice_batches
from airshed.operators.skew import join_groups


def _extract_prefix_shingles(nodes: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Return, as ``bucket``, each shingle that could be the first a ``node`` of ``n`` shingles shares with a match.

    ``room`` is the size of the largest set with which the node could still reach the threshold from that position.
    """

    @F.arrow_udf("array<long>")
    def hash_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            shingle_sets = [
                shingle_set(words, settings).view(np.int64)
                for words in hash_words(pc.ascii_lower(texts))
            ]
            yield pa.array(shingle_sets, pa.list_(pa.int64()))

    shingle_sets = stored(
        nodes.select(
            "node", hash_shingles(F.col("text").cast("string")).alias("shingles")
        )
    )
    shingles = shingle_sets.select(
        "node", F.size("shingles").alias("n"), F.explode("shingles").alias("bucket")
    )
    frequencies = stored(
        shingles.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    n_remaining = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("size"), "bucket")
    )
    numerator, denominator = settings.ratio
    return stored(
        join_groups(shingles, frequencies, ["bucket"])
        .withColumn("left", n_remaining)
        .filter(f"{denominator}L * left >= {numerator}L * n")
        .selectExpr(
            "bucket",
            "node",
            "n",
            f"{denominator + numerator}L * left DIV {numerator} - n AS room",
        )
    )


def assign_prefix_buckets(nodes: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Assign each ``node`` to buckets by its ``text``, so that any pair reaching the threshold shares a bucket.

    Each ``bucket`` has a ``size`` and a ``leader``, the node with the largest ``room``. Buckets with identical
    nodes, such as those produced by the shingles of one passage, are deduplicated.
    """
    prefixes = _extract_prefix_shingles(nodes, settings)
    size = F.count("*").alias("size")
    bounds = prefixes.groupBy("bucket").agg(
        F.min("n").alias("least_n"), F.max("room").alias("most_room"), size
    )
    with_bounds = join_groups(prefixes, stored(bounds.filter("size > 1")), ["bucket"])
    candidates = stored(
        with_bounds.filter("room >= least_n AND n <= most_room").select(
            "bucket", "node", "room"
        )
    )

    buckets = candidates.groupBy("bucket").agg(
        size,
        F.max_by("node", F.struct("room", "node")).alias("leader"),
        F.bit_xor(F.xxhash64("node")).alias("fingerprint"),
    )
    first_bucket = F.min(F.struct("bucket", "size", "leader")).alias("first")
    distinct_buckets = stored(
        buckets.filter("size > 1")
        .groupBy("fingerprint")
        .agg(first_bucket)
        .select("first.*")
    )
    return stored(join_groups(candidates.drop("room"), distinct_buckets, ["bucket"]))
