"""Build a Merkle manifest of a dataset, with a single root digest that commits to every row.

Rows are hashed in their input partitions, so no text is shuffled. Each group of rows has its own tree, and
a top tree combines the group roots. A node is identified by its ``tree``, its ``level`` above the leaves and
its ``position`` in that level. Trees are built in blocks of nodes, several levels per round, so no single
task has to process a large group or a large number of groups.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.frames import stored
from airshed.operators.skew import join_groups, with_running_totals
from airshed.sources.outputs import Outputs

TOP_TREE_ID = -1
NODE_KEY = ["tree", "level", "position"]


@dataclass(frozen=True)
class MerkleLayout:
    """Merkle tree settings: the ``columns`` hashed into each leaf, the grouping column and the tree arity.

    Each ``group_by`` value gets its own tree. A task holds ``arity ** block_levels`` nodes at a time.
    This block size does not affect any digest.
    """

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group_by: str = "lang"
    arity: int = 2
    block_levels: int = 10

    def __post_init__(self):
        if self.arity < 2 or not 2 <= self.block_size <= 2**20:
            raise ValueError(
                "A node needs two children or more, and a block from 2 to 2**20 nodes."
            )

    @property
    def block_size(self) -> int:
        return self.arity**self.block_levels

    def block(self) -> Column:
        return F.expr(f"position DIV {self.block_size}")

    def leaf(self) -> Column:
        """Return the row digest. Each value is encoded as ``<byte length>:<text>``, and null as ``-``."""
        values = (F.col(name).cast("string") for name in self.columns)
        fields = (
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
            for value in values
        )
        return F.sha2(
            F.concat(*(F.coalesce(field, F.lit("-")) for field in fields)), 256
        )


@dataclass(frozen=True)
class Manifest:
    """A Merkle ``root`` and the data needed to build inclusion proofs against it.

    ``entries`` holds each row's ``doc_id``, ``leaf``, ``tree``, ``position`` and the ``width`` of its tree.
    ``inner_nodes`` holds the key and ``digest`` of every other node, including those of the top tree.
    An excerpt holds a subset of the entries and only the nodes needed for their proofs.
    """

    entries: DataFrame
    inner_nodes: DataFrame
    root: str | None
    n_trees: int
    layout: MerkleLayout

    @property
    def nodes(self) -> DataFrame:
        return _to_leaf_nodes(self.entries).drop("width").union(self.inner_nodes)

    def is_excerpt(self) -> bool:
        """Return whether the root also commits to rows that are missing from ``entries``."""
        trees = self.entries.groupBy("tree", "width").agg(
            F.count_distinct("position").alias("listed")
        )
        return (
            trees.filter("listed = width").select("tree").distinct().count()
            < self.n_trees
        )

    def save(self, outputs: Outputs) -> None:
        """Write the manifest.

        The head table points to the others and is written last, so an interrupted save leaves the old manifest intact.
        """
        outputs.write(f"manifest/{self.root}/entries", self.entries)
        outputs.write(f"manifest/{self.root}/inner_nodes", self.inner_nodes)
        head = [(self.root, self.n_trees, json.dumps(asdict(self.layout)))]
        outputs.write(
            "manifest/head",
            outputs.spark.createDataFrame(
                head, "root string, n_trees long, layout string"
            ),
        )

    @classmethod
    def load(cls, outputs: Outputs) -> "Manifest":
        root, n_trees, layout = outputs.read("manifest/head").first()
        tables = (
            outputs.read(f"manifest/{root}/{name}")
            for name in ("entries", "inner_nodes")
        )
        return cls(*tables, root, n_trees, MerkleLayout(**json.loads(layout)))


def parent_digest(children: Iterable[str]) -> str:
    return sha256("".join(children).encode()).hexdigest()


def _to_leaf_nodes(entries: DataFrame) -> DataFrame:
    return entries.selectExpr(
        "tree", "0L AS level", "position", "leaf AS digest", "width"
    )


def _add_group_positions(
    df: DataFrame, group_columns: Sequence[str], order_by: Column
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group, and the group's row count as ``width``."""
    with_counts = with_running_totals(df, group_columns, order_by, {"n": F.lit(1)})
    return with_counts.selectExpr(
        *df.columns, "n_so_far - 1 AS position", "n_total AS width"
    )


def _build_trees(leaves: DataFrame, max_width: int, layout: MerkleLayout) -> DataFrame:
    """Build trees bottom-up and return all nodes, including the leaves, each with the ``width`` of its level."""

    def hash_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        digests, nodes = block["digest"].to_pylist(), []
        tree, level, start, width = (
            block[name][0].as_py() for name in (*NODE_KEY, "width")
        )
        max_level = level + layout.block_levels
        while width > 1 and level < max_level:
            level, start, width = (
                level + 1,
                start // layout.arity,
                -(-width // layout.arity),
            )
            digests = [
                parent_digest(digests[i : i + layout.arity])
                for i in range(0, len(digests), layout.arity)
            ]
            nodes += [
                (tree, level, position, digest, width)
                for position, digest in enumerate(digests, start)
            ]
        return pa.table(list(map(list, zip(*nodes))), [*NODE_KEY, "digest", "width"])

    nodes_by_round, current_level = [leaves], 0
    while layout.arity**current_level < max_width:
        frontier = (
            nodes_by_round[-1]
            .filter(f"level = {current_level} AND width > 1")
            .withColumn("block", layout.block())
        )
        nodes_by_round.append(
            stored(
                frontier.groupBy("tree", "block").applyInArrow(
                    hash_block, leaves.schema
                )
            )
        )
        current_level += layout.block_levels
    return reduce(DataFrame.union, nodes_by_round)


def build_manifest(docs: DataFrame, layout: MerkleLayout = MerkleLayout()) -> Manifest:
    """Build a Merkle manifest of every row in ``docs``.

    Digests are hex-encoded SHA-256, and a parent hashes the hex strings of its children. A group's leaves
    are sorted by ``doc_id`` (nulls first), then by digest, and each duplicate row gets its own leaf. Every
    ``arity`` consecutive nodes (possibly fewer at the end of a level) are hashed into a parent until one node
    remains. The top tree's leaves are sorted by group, nulls first. Null and empty text hash differently, and
    long texts are never truncated. Columns outside the layout are ignored. An empty table has no root.
    """
    hashed = docs.select(
        F.struct(layout.group_by).alias("group"), "doc_id", layout.leaf().alias("leaf")
    )
    leaves = stored(hashed.withColumn("serial", F.monotonically_increasing_id()))
    groups = _add_group_positions(
        leaves.groupBy("group").agg(F.count("*").alias("size")), [], F.col("group")
    )
    trees = stored(groups.selectExpr("group", "position AS tree", "size"))
    n_trees, max_width = trees.agg(F.count("*"), F.max("size")).first()

    leaves_with_tree = join_groups(leaves, trees, ["group"]).drop("group", "size")
    entries = stored(
        _add_group_positions(
            leaves_with_tree, ["tree"], F.struct("doc_id", "leaf", "serial")
        ).drop("serial")
    )
    group_trees = _build_trees(_to_leaf_nodes(entries), max_width or 0, layout)
    group_roots = group_trees.filter("width = 1").selectExpr(
        f"{TOP_TREE_ID}L AS tree",
        "0L AS level",
        "tree AS position",
        "digest",
        f"{n_trees}L AS width",
    )
    top_tree = _build_trees(stored(group_roots), n_trees, layout)
    root_node = top_tree.filter("width = 1").first()
    inner_nodes = group_trees.filter("level > 0").union(top_tree).drop("width")
    return Manifest(
        entries,
        inner_nodes,
        root_node["digest"] if root_node else None,
        n_trees,
        layout,
    )
