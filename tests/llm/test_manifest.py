from collections import Counter
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airshed.llm.manifest import MerkleLayout, build_manifest
from airshed.llm.proofs import (
    audit_against_manifest,
    build_excerpt,
    required_proof_nodes,
    build_multiproofs,
    add_proofs,
    find_unlisted_documents,
)
from airshed.llm.queries import (
    audit_documents,
    audit_excerpt,
    publish_excerpt,
    publish_manifest,
)
from airshed.sources.outputs import Outputs
from tests.llm.support import EDGE_CASE_ROWS, table
from tests.support import collect_sorted_tuples

TYPES = dict(
    doc_id=pa.int64(),
    source=pa.string(),
    lang=pa.string(),
    n_chars=pa.int64(),
    text=pa.string(),
)
# U+FF5E sorts before the emoji in UTF-8 byte order, but after it in UTF-16.
LANGUAGES = [None, "", "en", "en", "en", "de", "Z", "\uff5e", "😀"]
ROWS = [
    *((i, "web", LANGUAGES[i % 9], i % 5 or None, f"text é {i}") for i in range(150)),
    *((doc_id, None, "en", 1, text) for doc_id, text in EDGE_CASE_ROWS),
    (500, "-", "alone", 0, "long " * 1_000_000),
]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[tuple]]:
    paths, positions = [()] * len(nodes), range(len(nodes))
    while len(nodes) > 1:
        groups = [nodes[i : i + arity] for i in range(0, len(nodes), arity)]
        siblings = [
            ("".join(group[:i]), "".join(group[i + 1 :]))
            for group in groups
            for i in range(len(group))
        ]
        paths = [
            (*path, siblings[position]) for path, position in zip(paths, positions)
        ]
        nodes, positions = [digest(*group) for group in groups], [
            position // arity for position in positions
        ]
    return nodes[0], paths


def reference_proofs(rows, arity: int = 2) -> Counter:
    """Return the expected (doc_id, leaf, subroot, root, proof) tuple for each row, as a multiset."""

    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            leaf_of(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    trees = [
        reference_merkle_tree(list(map(leaf_of, group)), arity) for group in groups
    ]
    root, upper_paths = reference_merkle_tree([subroot for subroot, _ in trees], arity)
    return Counter(
        (row[0], leaf_of(row), subroot, root, path + upper_path)
        for group, (subroot, paths), upper_path in zip(groups, trees, upper_paths)
        for row, path in zip(group, paths)
    )


def collect_proofs(proofs_df) -> Counter:
    rows = proofs_df.collect()
    return Counter(
        (row.doc_id, row.leaf, row.subroot, row.root, tuple(map(tuple, row.proof)))
        for row in rows
    )


@pytest.fixture(scope="module")
def manifest(spark):
    conflicting_cols = {
        name: F.lit("given")
        for name in ("leaf", "tree", "position", "width", "group", "serial", "row")
    }
    return build_manifest(
        table(spark, ROWS, **TYPES).withColumns(conflicting_cols),
        MerkleLayout(block_levels=2),
    )


def test_proofs_match_reference_on_edge_cases(manifest):
    expected = reference_proofs(ROWS)
    assert collect_proofs(add_proofs(manifest, manifest.entries)) == expected
    assert {manifest.root} == {root for *_, root, _ in expected}


def test_sparse_subset_gets_same_proofs_and_preserves_columns(manifest):
    subset = manifest.entries.filter("doc_id % 11 = 3").withColumns(
        {"block": F.lit("given"), "root": F.lit(0)}
    )
    proofs_df = add_proofs(manifest, subset)
    expected = [
        proof
        for proof in reference_proofs(ROWS).elements()
        if (proof[0] or 0) > 0 and proof[0] % 11 == 3
    ]
    assert collect_proofs(proofs_df) == Counter(expected) and set(
        collect_sorted_tuples(proofs_df, "block")
    ) == {("given",)}


def test_full_block_multiproofs_omit_in_block_and_duplicate_nodes(manifest):
    proof_nodes = collect_sorted_tuples(
        build_multiproofs(manifest, manifest.entries),
        "of_tree",
        "block",
        "tree",
        "level",
    )
    assert len(set(proof_nodes)) == len(proof_nodes)
    assert (
        min(level for of_tree, _, tree, level in proof_nodes if tree == of_tree)
        == manifest.layout.block_levels
    )


@given(st.data(), st.integers(1, 70), st.integers(2, 4))
def test_required_proof_nodes_are_off_path_siblings(data, width, arity):
    leaves = data.draw(st.sets(st.integers(0, width - 1), min_size=1))
    levels = [level for level in range(8) if arity**level < width]
    path_nodes = {(level, leaf // arity**level) for level in levels for leaf in leaves}
    nodes = {(level, leaf // arity**level) for level in levels for leaf in range(width)}
    sibling_groups = {(level, position // arity) for level, position in path_nodes}
    expected = [
        (level, position)
        for level, position in sorted(nodes - path_nodes)
        if (level, position // arity) in sibling_groups
    ]
    assert list(required_proof_nodes(leaves, width, arity)) == expected


def test_audit_distinguishes_intact_changed_missing_and_new_rows(spark, manifest):
    changed_rows = [
        (3, "web", "en", 3, "other"),
        (4, "web", "fr", 4, "text é 4"),
        (902, None, "en", 1, None),
    ]
    new_row = (777, "web", "en", 1, "new")
    docs = table(
        spark,
        [
            *(row for row in ROWS if row[0] not in (3, 4, 5, 902)),
            *changed_rows,
            new_row,
        ],
        **TYPES,
    )
    audited = audit_against_manifest(manifest, docs).collect()

    failed = {
        row.doc_id: (row.status, row.folded_root is None)
        for row in audited
        if not row.verified
    }
    assert failed == {
        3: ("changed", False),
        4: ("changed", False),
        902: ("changed", False),
        5: ("missing", True),
    }
    assert len(audited) == len(ROWS) and all(
        row.verified == (row.status == "intact") for row in audited
    )
    assert collect_sorted_tuples(find_unlisted_documents(manifest, docs), "doc_id") == [
        (3,),
        (4,),
        (777,),
        (902,),
    ]


@pytest.mark.parametrize(
    "rows, arity",
    [(ROWS[:1], 2), (ROWS[2:3] * 40 + ROWS[:60], 3)],
    ids=["one row", "ternary"],
)
def test_single_leaf_and_ternary_trees_match_reference(spark, rows, arity):
    result = build_manifest(
        table(spark, rows, **TYPES), MerkleLayout(arity=arity, block_levels=2)
    )
    assert collect_proofs(add_proofs(result, result.entries)) == reference_proofs(
        rows, arity
    )


def test_empty_table_has_no_root_and_empty_audit(spark):
    empty_df = table(spark, [], **TYPES)
    empty_manifest = build_manifest(empty_df)
    assert (
        empty_manifest.root is None
        and audit_against_manifest(empty_manifest, empty_df).collect() == []
    )


def test_published_manifest_verifies_sample(spark, sample, tmp_path):
    rows = [
        tuple(row.values())
        for row in pq.read_table(
            f"{sample}/documents.parquet", columns=[*TYPES]
        ).to_pylist()
    ]
    assert collect_proofs(
        publish_manifest(spark, sample, str(tmp_path))
    ) == reference_proofs(rows)
    assert collect_sorted_tuples(
        audit_documents(spark, sample, str(tmp_path)), "status", "verified"
    ) == [("intact", True)] * len(rows)


def test_audit_job_reports_added_rows_and_rejects_mismatched_root(spark, tmp_path):
    def write_dataset(name: str, rows) -> str:
        table(spark, rows, **TYPES).write.parquet(
            str(tmp_path / name / "documents.parquet")
        )
        return str(tmp_path / name)

    root = (
        publish_manifest(spark, write_dataset("before", ROWS[:3]), str(tmp_path))
        .first()
        .root
    )
    unlisted_rows = [
        (doc_id, "web", "en", 1, text)
        for doc_id, text in [(0, "a"), (1, "b"), (1, "c"), (None, "d")]
    ]
    modified_dir = write_dataset("after", [ROWS[0], *unlisted_rows, *unlisted_rows])
    assert collect_sorted_tuples(
        audit_documents(spark, modified_dir, str(tmp_path), root),
        "doc_id",
        "status",
        "verified",
    ) == [
        (None, "added", False),
        (0, "added", False),
        (0, "intact", True),
        (1, "added", False),
        (1, "changed", False),
        (2, "missing", False),
    ]
    with pytest.raises(ValueError, match=root):
        audit_documents(spark, modified_dir, str(tmp_path), digest("another"))


def test_excerpt_preserves_proofs_and_contains_only_required_nodes(spark, manifest):
    ids = (None, 2, 3, 77, 500, 901, 904)
    subset = [row for row in ROWS if row[0] in ids]
    docs = table(
        spark, [*subset, *subset[:2], (777, "web", "en", 1, "new")], **TYPES
    ).withColumn("leaf", F.lit(0))
    excerpt = build_excerpt(manifest, docs)
    expected = [proof for proof in reference_proofs(ROWS).elements() if proof[0] in ids]
    assert collect_proofs(add_proofs(excerpt, excerpt.entries)) == Counter(expected)
    sibling_digests = {
        sibling for *_, proof in expected for step in proof for sibling in step
    }
    assert {node.digest for node in excerpt.inner_nodes.collect()} <= sibling_digests
    assert excerpt.is_excerpt() and not manifest.is_excerpt()
    assert build_excerpt(manifest, docs.limit(0)).nodes.collect() == []


def test_published_excerpt_verifies_subset_but_is_rejected_as_full_manifest(
    spark, manifest, tmp_path
):
    manifest_dir, excerpt_dir, subset_dir = (
        str(tmp_path / name) for name in ("whole", "part", "delivery")
    )
    manifest.save(Outputs(spark, manifest_dir))
    rows = [ROWS[5], ROWS[40], (6, "web", "Z", 1, "forged")]
    table(spark, rows, **TYPES).write.parquet(f"{subset_dir}/documents.parquet")
    assert collect_sorted_tuples(
        publish_excerpt(spark, subset_dir, manifest_dir, excerpt_dir), "doc_id"
    ) == [(5,), (40,)]
    audited = collect_sorted_tuples(
        audit_excerpt(spark, subset_dir, excerpt_dir, manifest.root),
        "doc_id",
        "status",
        "verified",
    )
    assert audited == [(5, "intact", True), (6, "added", False), (40, "intact", True)]
    with pytest.raises(ValueError, match="is an excerpt"):
        audit_documents(spark, subset_dir, excerpt_dir, manifest.root)
    with pytest.raises(ValueError, match="a folder of its own"):
        publish_excerpt(spark, subset_dir, manifest_dir, f"{manifest_dir}/")
