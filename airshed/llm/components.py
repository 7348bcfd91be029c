"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.frames import stored
from airshed.operators.skew import join_groups


def _aggregate_neighbours(edges_df: DataFrame) -> DataFrame:
    """For each node, return the minimum id of it and its neighbours, its degree, and its count of lower neighbours."""
    adjacency_df = edges_df.selectExpr(
        "stack(2, high, low, low, high) AS (node, other)"
    )
    return adjacency_df.groupBy("node").agg(
        F.min(F.least("node", "other")).alias("least"),
        F.count("*").alias("size"),
        F.count_if(F.col("other") < F.col("node")).alias("lower"),
    )


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the smallest reachable node id.

    The component's root node has no output row. Each iteration is materialised in the shared folder, and
    adjacency lists are never collected, so components may be of any size or shape.
    """
    oriented_df = pairs_df.select(
        F.greatest(*pairs_df.columns).alias("high"),
        F.least(*pairs_df.columns).alias("low"),
    )
    edges_df = stored(oriented_df.filter("high != low").distinct())
    while True:
        node_stats_df = stored(_aggregate_neighbours(edges_df))
        if not node_stats_df.filter("lower > 0 AND size > 1").count():
            return edges_df.selectExpr("high AS node", "low AS component")
        joined_df = join_groups(
            edges_df, node_stats_df.selectExpr("node AS low", "least", "size"), ["low"]
        )
        large_star_df = stored(joined_df.selectExpr("high", "least AS low"))
        parents_df = large_star_df.groupBy("high").agg(
            F.min("low").alias("least"), F.count("*").alias("size")
        )
        small_star_df = join_groups(large_star_df, parents_df, ["high"]).selectExpr(
            "if(low = least, high, low) AS high", "least AS low"
        )
        edges_df = stored(small_star_df.distinct())
