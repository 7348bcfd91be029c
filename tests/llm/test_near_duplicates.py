import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airshed.llm import minhash, near_duplicates, queries
from airshed.llm.components import connected_components
from airshed.llm.minhash import MinHashConfig
from airshed.llm.near_duplicates import group_near_duplicates, keep_one_of_each_group
from airshed.llm.prefix_filter import assign_prefix_buckets
from airshed.llm.words import hash_words
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_random_words,
    make_random_text,
    table,
)
from tests.support import collect_sorted_tuples


def shingles(text: str | None) -> set:
    words = tuple((text or "").encode().lower().split())
    return {words[i : i + 5] for i in range(max(len(words) - 4, 1))} - {()}


def brute_force(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [shingles(text) for _, text in rows]
    labels = np.arange(len(rows))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels[labels == labels[b]] = labels[a]
    results = []
    for (doc_id, _), doc_shingles, label in zip(rows, shingle_sets, labels):
        member_ids = (rows[i][0] for i in np.flatnonzero(labels == label))
        component_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        results.append(
            (doc_id, len(doc_shingles), component_id, doc_id == component_id)
        )
    return sorted(
        results, key=lambda row: [(value is not None, value) for value in row]
    )


def test_grouping_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    chain_words, at_threshold, below_threshold = (
        make_random_text(seed, 400).split() for seed in (1, 2, 3)
    )
    texts = [
        *(" ".join(chain_words[start : start + 204]) for start in range(0, 160, 20)),
        " ".join(at_threshold[:104]),
        " ".join(at_threshold[:79]),
        " ".join(below_threshold[:104]),
        " ".join(below_threshold[:78]),
        "Two Words",
        " two\n\twords ",
        "two words more",
        "ÉTÉ chaud",
        "été chaud",
        make_random_text(901, 90),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = collect_sorted_tuples(
        group_near_duplicates(make_documents(spark, rows)),
        "doc_id",
        "n_shingles",
        "component_id",
        "kept",
    )
    assert actual == brute_force(rows)
    assert {(7, 200, 0, False), (9, 75, 8, False), (11, 74, 11, True)} <= set(actual)


def test_skewed_group_matches_brute_force_with_small_tiles_and_blocks(spark):
    rng = random.Random(0)
    original = make_random_text(4, 150)
    texts = [
        replace_random_words(original, rng.randint(0, 8), seed) for seed in range(120)
    ]
    texts += [
        replace_random_words(rng.choice(texts), 3, seed) for seed in range(200, 240)
    ] + [make_random_text(5, 40)] * 50
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts))
    grouped = group_near_duplicates(
        make_documents(spark, rows), tile_side=8, block_shingles=10_000
    )
    assert collect_sorted_tuples(
        grouped, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force(rows)


def make_templated_rows(body_word_counts: list[int]) -> list[tuple[int, str]]:
    return [
        (i, f"{make_random_text(0, 200)} {make_random_text(i + 1, n_words)}")
        for i, n_words in enumerate(body_word_counts)
    ]


def test_shared_template_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_fn = near_duplicates._meetings

    def record_pair_count(tiles, settings):
        pair_counts.append(
            tiles.selectExpr("sum(size(members) * (size(members) - 1) DIV 2)").first()[
                0
            ]
            or 0
        )
        return original_fn(tiles, settings)

    monkeypatch.setattr(near_duplicates, "_meetings", record_pair_count)
    rows = make_templated_rows([44] * 2_000)
    rows.append((2_000, replace_random_words(rows[7][1], 1, 0)))
    dropped = group_near_duplicates(make_documents(spark, rows)).filter("NOT kept")
    assert collect_sorted_tuples(dropped, "doc_id", "component_id") == [(2_000, 7)]
    assert sum(pair_counts) < 5 * len(rows)


def test_templated_pages_of_varying_length_match_brute_force(spark):
    rows = make_templated_rows([28 + i % 25 for i in range(250)])
    grouped = group_near_duplicates(make_documents(spark, rows))
    assert collect_sorted_tuples(
        grouped, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force(rows)


def test_every_pair_meeting_threshold_shares_a_prefix_bucket(spark):
    rng = random.Random(2)
    words = make_random_text(8, 60).split()
    texts = [
        " ".join(words[rng.randrange(12) : rng.randrange(20, 60)]) for _ in range(80)
    ]
    members = collect_sorted_tuples(
        assign_prefix_buckets(
            make_documents(spark, enumerate(texts)).toDF("node", "text"),
            MinHashConfig(),
        ),
        "node",
        "bucket",
    )
    buckets = [
        {bucket for node, bucket in members if node == doc_id} for doc_id in range(80)
    ]
    shingle_sets = [*map(shingles, texts)]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(80), 2)
        if 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    ]
    assert similar_pairs and all(buckets[a] & buckets[b] for a, b in similar_pairs)


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    text_a = make_random_text(6, 200)
    text_b = make_random_text(7, 200)
    rows = [
        (1, text_a),
        (1, text_a),
        (1, replace_random_words(text_a, 1, 0)),
        (2, text_a),
        (None, text_b),
        (None, replace_random_words(text_b, 1, 0)),
    ]
    deduplicated = keep_one_of_each_group(
        make_documents(spark, [*rows, (3, None), (3, None), (4, None), (5, "")])
    )
    assert deduplicated.columns == ["doc_id", "text"]
    assert collect_sorted_tuples(deduplicated, "doc_id") == [
        (None,),
        (1,),
        (3,),
        (4,),
        (5,),
    ]


def test_job_matches_brute_force(spark, data_root):
    docs = pq.read_table(data_root / "sf0.001/documents.parquet").to_pydict()
    grouped = queries.near_duplicate_groups(spark, str(data_root / "sf0.001"))
    assert collect_sorted_tuples(grouped) == brute_force(
        list(zip(docs["doc_id"], docs["text"]))
    )


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 130)),
        (7, 7),
        (900, 900),
    ]
    components = dict(
        collect_sorted_tuples(
            connected_components(table(spark, edges, a=pa.int64(), b=pa.int64()))
        )
    )
    assert components == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 130), 500], 100
    )


@pytest.mark.parametrize("compared", [40, 120, 240])
def test_posterior_crosses_miss_probability_at_pruning_bound(compared):
    config = MinHashConfig()
    grid = np.linspace(0, 1, 200_001)

    def posterior(matches: int) -> float:
        density = grid**matches * (1 - grid) ** (compared - matches)
        return density[grid >= config.threshold].sum() / density.sum()

    min_matches = config.least_matches(compared)
    assert (
        posterior(min_matches - 1) < config.miss_probability <= posterior(min_matches)
    )


def test_signature_agreement_has_binomial_mean_and_std():
    agreements = []
    for seed in range(300):
        words = make_random_text(seed, 104).split()
        sketches = minhash.compute_sketches(
            hash_words(pa.array([" ".join(words), " ".join(words[:79])])),
            MinHashConfig(),
        )
        left, right = (
            np.frombuffer(packed, np.uint16)
            for packed in sketches.field("signature").to_pylist()
        )
        agreements.append((left == right).mean())
    assert np.mean(agreements) == pytest.approx(0.75, abs=0.006)
    assert np.std(agreements) == pytest.approx(
        np.sqrt(0.75 * 0.25 / MinHashConfig().hashes), rel=0.15
    )
