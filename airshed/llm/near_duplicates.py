"""Near-duplicate detection with MinHash LSH, sequential Bayesian pruning and exact verification.

Texts with identical shingle sets collapse into one node. Pairs are then searched in two rounds, so that a large
group of duplicates costs about one comparison per node. First, every node is compared with its leader, the most
central node in its buckets. Then only nodes that share a bucket but not yet a component are compared.
Buckets that still hold many components, such as pages built on one template, first pass an exact prefix filter.
Bucket size is not capped: large buckets are split into tiles, and texts are compared in blocks of bounded size.
Candidate pairs exist only inside tasks, which emit only links.
"""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm import minhash
from airshed.llm.columns import text_or_empty
from airshed.llm.components import connected_components
from airshed.llm.frames import document_key, join_results, unused_column_name, stored
from airshed.llm.minhash import MinHashConfig
from airshed.llm.prefix_filter import assign_prefix_buckets
from airshed.llm.words import hash_words, slice_batches
from airshed.operators.skew import join_groups

TILE_SIDE = 256
LARGE_BUCKET_THRESHOLD = 32  # With up to this many candidates in a bucket, a node is compared with all of them.
BLOCK_SHINGLES = 400_000
NODE_WEIGHT = 400  # Per-node overhead in shingles, which bounds the pair count in blocks of very short texts.

BLOCK_PAIR_KEY = ["low_block", "high_block"]
MEMBERSHIP_COLUMNS = ["bucket", "band", "node"]


def _sketch_documents(docs: DataFrame, settings: MinHashConfig) -> DataFrame:
    @F.arrow_udf("n_shingles long, digest binary, signature binary")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            yield minhash.compute_sketches(hash_words(pc.ascii_lower(texts)), settings)

    sketches = docs.select(
        document_key().alias("document"), sketch(text_or_empty()).alias("sketch")
    )
    return stored(sketches.select("document", "sketch.*")).filter("n_shingles > 0")


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct shingle set, with a representative ``document`` and the minimum document id."""
    shingle_sets = sketches.groupBy("digest").agg(
        F.min("document").alias("document"),
        F.min("document.doc_id").alias("least_id"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature"),
        F.count("*").alias("size"),
    )
    return stored(shingle_sets.withColumn("node", F.monotonically_increasing_id()))


def _assign_lsh_buckets(shingle_sets: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Return a row per ``node`` and shared ``bucket``, with the bucket's ``size`` and the node's ``centrality``."""
    band_bytes = 2 * settings.band_hashes
    bands = (
        F.substring("signature", band * band_bytes + 1, band_bytes)
        for band in range(settings.bands)
    )
    buckets = (F.xxhash64(F.lit(band), hashes) for band, hashes in enumerate(bands))
    node_buckets = shingle_sets.select(
        "node", F.posexplode(F.array(*buckets)).alias("band", "bucket")
    )
    shared_buckets = stored(
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    members = join_groups(node_buckets, shared_buckets, ["bucket"])
    return stored(
        members.withColumn("centrality", F.sum("size").over(Window.partitionBy("node")))
    )


def _assign_leaders(
    members: DataFrame, shingle_sets: DataFrame, docs: DataFrame, block_shingles: int
) -> DataFrame:
    """Return the nodes in shared buckets with their ``leader``, ``signature``, ``text`` and ``block``.

    Nodes with the same leader share blocks, so the pairs to verify fall into few block pairs.
    """
    centres = members.groupBy("bucket", "size").agg(
        F.max(F.struct("centrality", "node")).alias("centre")
    )
    votes = (
        join_groups(members.select("bucket", "node"), stored(centres), ["bucket"])
        .groupBy("node", "centre")
        .count()
    )
    priority = F.struct(F.col("centre.node") != F.col("node"), "count", "centre")
    node_leaders = votes.groupBy("node").agg(
        F.max_by("centre.node", priority).alias("leader")
    )
    nodes = stored(
        node_leaders.join(
            shingle_sets.select("node", "document", "n_shingles", "signature"), "node"
        )
    )

    n_blocks = F.ceil(F.sum(F.col("n_shingles") + NODE_WEIGHT) / block_shingles).alias(
        "blocks"
    )
    leader_stats = nodes.groupBy("leader").agg(n_blocks, F.count("*").alias("size"))
    block = F.xxhash64("leader", F.pmod(F.xxhash64("node"), "blocks")).alias("block")
    node_blocks = join_groups(nodes, leader_stats, ["leader"]).select(
        "document", "node", "leader", "signature", block
    )
    texts = docs.select(
        document_key().alias("document"), F.col("text").cast("binary").alias("text")
    )
    return stored(
        node_blocks.join(texts, "document").drop("document").dropDuplicates(["node"])
    )


def _member_struct(component: Column, side: Column) -> Column:
    return F.struct(
        "node", component.alias("component"), "block", side.alias("side"), "signature"
    )


def _build_leader_tiles(nodes: DataFrame) -> DataFrame:
    """Build one tile for each pair of a node and its leader."""
    member = _member_struct(F.col("node"), F.col("node"))
    followers = nodes.filter("node != leader").select(
        "leader", member.alias("follower")
    )
    leaders = nodes.select(F.col("node").alias("leader"), member.alias("leading"))
    leaders_with_size = (
        followers.groupBy("leader")
        .agg(F.count("*").alias("size"))
        .join(leaders, "leader")
    )
    pairs = join_groups(followers, stored(leaders_with_size), ["leader"])
    return pairs.select(
        F.lit(0).alias("band"), F.array("leading", "follower").alias("members")
    )


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of multi-component buckets, with the bucket's ``size`` and largest (``main``) component."""
    labelled = stored(
        _add_component_labels(members.select(MEMBERSHIP_COLUMNS), components)
    )
    component_counts = labelled.groupBy("bucket", "component").count()
    main_component = F.max(F.struct("count", "component")).alias("main")
    bucket_stats = component_counts.groupBy("bucket").agg(
        F.sum("count").alias("size"), main_component
    )
    return stored(
        join_groups(
            labelled, stored(bucket_stats.filter("main.count < size")), ["bucket"]
        )
    )


def _build_remaining_tiles(
    unresolved: DataFrame, nodes: DataFrame, tile_side: int
) -> DataFrame:
    """Build tiles that cover every cross-component pair in each bucket.

    A large bucket is split into parts, separately for its main component and for the rest. Each part of the rest
    is paired with every part. Parts of the main component are never paired with each other, however many there are.
    """
    is_large = F.col("size") > tile_side
    is_main = is_large & (F.col("component") == F.col("main.component"))
    n_other_parts = F.ceil((F.col("size") - F.col("main.count")) / tile_side)
    n_main_parts = F.when(is_large, F.ceil(F.col("main.count") / tile_side)).otherwise(
        0
    )
    member_hash = F.xxhash64("node", "bucket")
    part = F.when(is_main, n_other_parts + F.pmod(member_hash, n_main_parts)).otherwise(
        F.pmod(member_hash, n_other_parts)
    )
    n_partners = F.when(is_main, n_other_parts).otherwise(n_other_parts + n_main_parts)

    assignments = unresolved.join(
        nodes.select("node", "block", "signature"), "node"
    ).withColumn("part", part)
    assignments = assignments.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    side = F.when(F.col("part") == F.col("partner"), F.col("node")).otherwise(
        F.col("part")
    )
    tiles = assignments.groupBy(
        "bucket", "band", F.least("part", "partner"), F.greatest("part", "partner")
    )
    return tiles.agg(
        F.collect_list(_member_struct(F.col("component"), side)).alias("members")
    ).select("band", "members")


def _meetings(tiles: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Return each ``node`` with the block pairs in which it has a candidate that survives pruning."""
    pruned = tiles.mapInArrow(
        partial(minhash.prune, settings=settings),
        "low_block long, high_block long, node long",
    )
    return stored(pruned.distinct())


def _find_links(
    tiles: DataFrame, nodes: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Prune the tiles' candidate pairs and verify the rest. A text is sent once to each block pair that needs it."""
    members = F.sort_array(
        F.collect_list(F.struct("block", "node", "component", "signature", "text"))
    )
    block_pairs = (
        _meetings(tiles, settings)
        .join(nodes, "node")
        .groupBy(*BLOCK_PAIR_KEY)
        .agg(members.alias("members"))
    )
    return block_pairs.mapInArrow(
        partial(minhash.verify, settings=settings), "node long, component long"
    )


def _add_component_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _merge_components(
    components: DataFrame, tiles: DataFrame, nodes: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Merge the components connected by links found in ``tiles``."""
    return connected_components(
        components.union(
            _find_links(tiles, _add_component_labels(nodes, components), settings)
        )
    )


def _prefix_filter_large_buckets(
    unresolved: DataFrame,
    components: DataFrame,
    nodes: DataFrame,
    settings: MinHashConfig,
    size_threshold: int,
) -> tuple[DataFrame, DataFrame]:
    """Apply the prefix filter to large buckets and return the updated unresolved members and components.

    Any linked pair in a large bucket also shares a prefix bucket, so small prefix buckets replace the large bucket.
    Nodes in large prefix buckets are compared with their leader, and only they stay in the original large buckets.
    """
    is_large = F.col("size") - F.col("main.count") > size_threshold
    large_buckets = unresolved.filter(is_large)
    if large_buckets.isEmpty():
        return unresolved, components
    prefix_buckets = assign_prefix_buckets(
        nodes.join(large_buckets, "node", "left_semi"), settings
    ).withColumn("band", F.lit(0))
    leader = F.max_by("leader", F.struct("size", "leader")).alias("leader")
    dense_nodes = stored(
        prefix_buckets.filter(F.col("size") > size_threshold)
        .groupBy("node")
        .agg(leader)
    )
    if not dense_nodes.isEmpty():
        components = _merge_components(
            components,
            _build_leader_tiles(nodes.drop("leader").join(dense_nodes, "node")),
            nodes,
            settings,
        )
    retained = (
        unresolved.filter(~is_large),
        large_buckets.join(dense_nodes, "node", "left_semi"),
        prefix_buckets.filter(F.col("size") <= size_threshold),
    )
    return (
        _find_unresolved_members(
            reduce(DataFrame.union, (df.select(MEMBERSHIP_COLUMNS) for df in retained)),
            components,
        ),
        components,
    )


def _find_components(
    docs: DataFrame, settings: MinHashConfig, tile_side: int, block_shingles: int
) -> DataFrame:
    """Return each non-blank ``document`` with ``n_shingles``, its ``component`` and that component's minimum id."""
    sketches = _sketch_documents(docs, settings)
    shingle_sets = _deduplicate_shingle_sets(sketches)
    members = _assign_lsh_buckets(shingle_sets, settings)
    nodes = _assign_leaders(members, shingle_sets, docs, block_shingles)

    singletons = nodes.withColumn("component", F.col("node"))
    components = connected_components(
        _find_links(_build_leader_tiles(nodes), singletons, settings)
    )
    unresolved = _find_unresolved_members(members, components)
    unresolved, components = _prefix_filter_large_buckets(
        unresolved, components, nodes, settings, min(tile_side, LARGE_BUCKET_THRESHOLD)
    )
    components = _merge_components(
        components,
        _build_remaining_tiles(unresolved, nodes, tile_side),
        nodes,
        settings,
    )

    labelled = stored(
        _add_component_labels(
            shingle_sets.select(
                "node", "digest", "least_id", F.col("size").alias("copies")
            ),
            components,
        )
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("least_id").alias("component_id"), F.count("*").alias("size")
    )
    set_components = join_groups(labelled, component_ids, ["component"]).withColumn(
        "size", F.col("copies")
    )
    doc_components = join_groups(
        sketches.drop("signature"), stored(set_components), ["digest"]
    )
    return stored(
        doc_components.select(
            "document", "n_shingles", "component", "component_id"
        ).distinct()
    )


def _result_columns(match: Column) -> dict[str, Column]:
    component_id = F.when(match.isNull(), F.col("doc_id")).otherwise(
        match["component_id"]
    )
    return {
        "n_shingles": F.coalesce(match["n_shingles"], F.lit(0)),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(F.col("doc_id")),
    }


def group_near_duplicates(
    docs: DataFrame,
    settings: MinHashConfig = MinHashConfig(),
    tile_side: int = TILE_SIDE,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the minimum connected ``doc_id``) and ``kept`` (the row has that id).

    Text is split into words on ASCII whitespace, with A to Z lowercased. A text with too few words for a shingle
    counts as one shingle. A null or blank text is never linked and is always kept.
    Two texts are linked if the Jaccard similarity of their full shingle sets reaches the threshold.
    Links depend on text, not ids. A row with a null id is linked like any other, and is kept only if every id
    in its component is null. Duplicate rows get the same result, so all duplicates of a kept row are kept.
    Texts are sketched and compared without truncation, and longer ones take up more of their block.
    """
    return join_results(
        docs,
        document_key(),
        _find_components(docs, settings, tile_side, block_shingles),
        _result_columns,
    )


def keep_one_of_each_group(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return one row per component from those that ``group_near_duplicates`` keeps, with only the input columns.

    If the minimum id is duplicated or null, a hash of the text breaks the tie. Rows with no words are
    deduplicated only if both id and text match.
    """
    doc_components = _find_components(docs, settings, TILE_SIDE, BLOCK_SHINGLES)
    representative = F.min_by(
        "document", F.struct(F.col("document.doc_id").isNull(), "document")
    )
    duplicates = doc_components.join(
        doc_components.groupBy("component").agg(representative.alias("document")),
        "document",
        "left_anti",
    )
    join_key = unused_column_name(docs)
    retained = docs.withColumn(join_key, document_key()).join(
        duplicates.select(F.col("document").alias(join_key)), join_key, "left_anti"
    )
    return retained.dropDuplicates([join_key]).drop(join_key)
