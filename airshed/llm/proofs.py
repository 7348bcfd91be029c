"""Merkle inclusion proofs against a manifest's root, using Octopus multiproofs (Aumasson and Endignoux, 2018).

The leaves to prove are split into partitions of adjacent leaves, whose paths to the root mostly overlap. Each
partition lists the sibling nodes that it cannot compute, and a single join fetches them all. It then
hashes every shared inner node once and extracts each leaf's proof from the result. A full partition
of 1,024 leaves fetches one node per level above it, where separate proofs would fetch 1,024.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airshed.llm.frames import stored
from airshed.llm.manifest import NODE_KEY, TOP_TREE_ID, Manifest, parent_digest
from airshed.operators.skew import LookupTable, salted_join

PARTITION_KEY = ["of_tree", "block"]
PROOF_SCHEMA = (
    "subroot string, root string, proof array<struct<left: string, right: string>>"
)

Siblings = dict[int, tuple[str, str]]


def _sibling_ranges(
    positions: Iterable[int], width: int, arity: int
) -> Iterator[list[range]]:
    """For each level below the root, yield the sibling ranges on the paths from the given leaves."""
    while width > 1:
        positions = sorted({position // arity for position in positions})
        yield [
            range(parent * arity, min((parent + 1) * arity, width))
            for parent in positions
        ]
        width = -(-width // arity)


def required_proof_nodes(
    positions: Iterable[int], width: int, arity: int
) -> Iterator[tuple[int, int]]:
    """Yield the level and position of the minimal set of nodes needed to compute the root from the given leaves."""
    known_positions = set(positions)
    for level, groups in enumerate(_sibling_ranges(known_positions, width, arity)):
        yield from (
            (level, position)
            for group in groups
            for position in group
            if position not in known_positions
        )
        known_positions = {group.start // arity for group in groups}


def _compute_root_and_siblings(
    known_digests: Mapping[int, str],
    fetched_digests: Mapping[tuple, str],
    tree: int,
    width: int,
    arity: int,
) -> tuple[str, list[Siblings]]:
    """Compute the root digest from the given leaves, and each path node's left and right sibling digests by level."""
    levels = []
    for level, groups in enumerate(_sibling_ranges(known_digests, width, arity)):
        siblings, parents = {}, {}
        for group in groups:
            digests = [
                known_digests.get(position) or fetched_digests[tree, level, position]
                for position in group
            ]
            parents[group.start // arity] = parent_digest(digests)
            for i, position in enumerate(group):
                siblings[position] = "".join(digests[:i]), "".join(digests[i + 1 :])
        known_digests = parents
        levels.append(siblings)
    return known_digests[0], levels


def _build_leaf_proofs(
    tree_paths: Iterable[tuple[np.ndarray, list[Siblings]]], n_leaves: int, arity: int
) -> pa.Array:
    """Build each leaf's proof through successive trees, given each tree's leaf positions and siblings by level."""
    steps, step_indices = [], []
    for positions, levels in tree_paths:
        for level, siblings in enumerate(levels):
            step_indices.append(
                len(steps) + np.searchsorted(list(siblings), positions // arity**level)
            )
            steps += siblings.values()
    shared_steps = pa.array(
        steps, pa.struct({"left": pa.string(), "right": pa.string()})
    )
    offsets = np.arange(n_leaves + 1, dtype=np.int32) * len(step_indices)
    return pa.ListArray.from_arrays(
        offsets, shared_steps.take(np.array(step_indices, np.int64).T.ravel())
    )


def _add_partition_key(manifest: Manifest, entries: DataFrame) -> DataFrame:
    key_columns = F.col("tree").alias("of_tree"), manifest.layout.block().alias("block")
    return entries.select(*key_columns, F.struct("*").alias("entry"))


def build_multiproofs(manifest: Manifest, entries: DataFrame) -> DataFrame:
    """Fetch the nodes that each partition of ``entries``, keyed by ``of_tree`` and ``block``, cannot compute."""
    n_trees = manifest.n_trees
    arity = manifest.layout.arity
    columns = [*PARTITION_KEY, *NODE_KEY]

    def list_missing_nodes(key: tuple[pa.Scalar, ...], partition: pa.Table) -> pa.Table:
        (tree, block), leaves = (part.as_py() for part in key), partition[
            "entry"
        ].combine_chunks()
        subtree_nodes = required_proof_nodes(
            leaves.field("position").to_pylist(),
            leaves.field("width")[0].as_py(),
            arity,
        )
        required_nodes = [(tree, block, tree, *node) for node in subtree_nodes]
        required_nodes += [
            (tree, block, TOP_TREE_ID, *node)
            for node in required_proof_nodes([tree], n_trees, arity)
        ]
        return pa.table(
            list(np.array(required_nodes, np.int64).reshape(-1, len(columns)).T),
            columns,
        )

    partitions = _add_partition_key(
        manifest, entries.select("tree", "position", "width")
    ).groupBy(PARTITION_KEY)
    missing_nodes = stored(
        partitions.applyInArrow(
            list_missing_nodes, ", ".join(f"{name} long" for name in columns)
        )
    )
    return salted_join(missing_nodes, manifest.nodes, NODE_KEY).select(
        *columns, "digest"
    )


def add_proofs(manifest: Manifest, entries: DataFrame) -> DataFrame:
    """Add ``proof`` and the resulting ``subroot`` and ``root`` to any subset of the manifest's entries.

    A proof has one step per level, with the digests ``left`` and ``right`` of the path. Both are empty where
    the path has no sibling. Other columns pass through, unless an added column has the same name.
    """
    n_trees = manifest.n_trees
    arity = manifest.layout.arity
    proof_schema = StructType.fromDDL(PROOF_SCHEMA)
    entries = entries.drop(*proof_schema.names)
    schema = StructType(entries.schema.fields + proof_schema.fields)

    def expand_multiproof(
        key: tuple[pa.Scalar, ...], partition: pa.Table, nodes: pa.Table
    ) -> pa.Table:
        tree = key[0].as_py()
        leaves = partition["entry"].combine_chunks()
        positions = leaves.field("position").to_numpy()
        width = leaves.field("width")[0].as_py()
        fetched_digests = {
            tuple(node[name] for name in NODE_KEY): node["digest"]
            for node in nodes.to_pylist()
        }
        leaf_digests = dict(zip(positions.tolist(), leaves.field("leaf").to_pylist()))
        subroot, subtree_levels = _compute_root_and_siblings(
            leaf_digests, fetched_digests, tree, width, arity
        )
        root, top_tree_levels = _compute_root_and_siblings(
            {tree: subroot}, fetched_digests, TOP_TREE_ID, n_trees, arity
        )
        tree_paths = [
            (positions, subtree_levels),
            (np.full(len(leaves), tree), top_tree_levels),
        ]
        root_columns = (pa.repeat(digest, len(leaves)) for digest in (subroot, root))
        return pa.table(
            [
                *leaves.flatten(),
                *root_columns,
                _build_leaf_proofs(tree_paths, len(leaves), arity),
            ],
            schema.names,
        )

    partitions = _add_partition_key(manifest, entries).groupBy(PARTITION_KEY)
    return partitions.cogroup(
        stored(build_multiproofs(manifest, entries)).groupBy(PARTITION_KEY)
    ).applyInArrow(expand_multiproof, schema)


def build_excerpt(manifest: Manifest, docs: DataFrame) -> Manifest:
    """Return a manifest with only the entries and multiproofs that prove ``docs`` against the same root.

    It identifies no other document. Rows that are not in the manifest are left out, so an audit reports them.
    A row keeps all its entries however often it occurs in ``docs``. Empty input gives an excerpt with only the root.
    """
    doc_leaves = docs.select(manifest.layout.leaf().alias("leaf")).distinct()
    entries = stored(
        salted_join(manifest.entries, doc_leaves, ["leaf"]).select(
            manifest.entries.columns
        )
    )
    nodes = build_multiproofs(manifest, entries).select(*NODE_KEY, "digest").distinct()
    return replace(manifest, entries=entries, inner_nodes=stored(nodes))


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root digest from a leaf and its proof. This is all that a verifier needs."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step["left"], acc, step["right"]), 256),
    )


def find_unlisted_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that are not in the manifest because they are new or changed."""
    hashed_docs = docs.select(
        F.struct("*").alias("row"), manifest.layout.leaf().alias("leaf")
    )
    return hashed_docs.join(manifest.entries, "leaf", "left_anti").select("row.*")


def audit_against_manifest(
    manifest: Manifest, docs: DataFrame, with_additions: bool = False
) -> DataFrame:
    """Compare a dataset with its manifest and return every entry with its proof and the status of its row.

    ``status`` is ``intact`` if the row occurs in ``docs`` at least once, ``changed`` if instead an unlisted row has
    its id (using the smallest digest if several do), and ``missing`` otherwise. Null ids never match.
    ``folded_root`` is the root computed from the current row and the proof; ``verified`` means it is the manifest's.
    ``with_additions`` also returns every other distinct row of ``docs``, as ``added``, unverified and without a proof.
    """
    doc_leaves = stored(
        docs.select("doc_id", manifest.layout.leaf().alias("leaf")).distinct()
    )
    unlisted = doc_leaves.join(
        manifest.entries.select("leaf").distinct(), "leaf", "left_anti"
    )
    changes = LookupTable(
        unlisted.groupBy("doc_id").agg(F.min("leaf").alias("changed"))
    )
    matched = salted_join(
        manifest.entries,
        doc_leaves.selectExpr("leaf", "true AS is_intact"),
        ["leaf"],
        "left",
    )
    compared = stored(changes.join(matched, ["doc_id"], "left"))

    status = (
        F.when(F.col("is_intact"), "intact")
        .when(F.col("changed").isNotNull(), "changed")
        .otherwise("missing")
    )
    current_leaf = F.when(F.col("is_intact"), F.col("leaf")).otherwise(F.col("changed"))
    audited = (
        add_proofs(manifest, compared)
        .withColumns(
            {
                "status": status,
                "folded_root": compute_root_from_proof(current_leaf, F.col("proof")),
            }
        )
        .withColumn("verified", F.col("folded_root").eqNullSafe(manifest.root))
        .drop("is_intact", "changed")
    )
    if not with_additions:
        return audited
    replacements = (
        compared.filter(status == "changed").selectExpr("changed AS leaf").distinct()
    )
    additions = unlisted.join(replacements, "leaf", "left_anti").selectExpr(
        "*", "'added' AS status", "false AS verified"
    )
    return audited.unionByName(additions, allowMissingColumns=True)
