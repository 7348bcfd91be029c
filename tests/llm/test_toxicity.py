"""Tests for toxicity scoring. The insults in this file are synthetic test data."""

import math
import random
import shutil
import zlib

import pandas as pd
import pyarrow as pa
import pytest
import xxhash

from airshed.llm import queries
from airshed.llm.toxicity import _build_compressor, fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_random_words,
    make_random_text,
    table,
)
from tests.support import collect_sorted_tuples

INSULTS = ["snollygoster", "mumpsimus", "gobermouch", "scobberlotcher", "fopdoodle"]
VOCABULARY = make_random_text(0, 300).split()


def make_text_with_insults(seed: int, n_words: int, n_insults: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.sample(
            rng.choices(VOCABULARY, k=n_words) + rng.choices(INSULTS, k=n_insults),
            n_words + n_insults,
        )
    )


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


TRAINING = [
    (doc_id, make_text_with_insults(doc_id, 40 + doc_id, 3 * (doc_id % 5 == 0)))
    for doc_id in range(300)
]
LABELS = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]


def test_detects_toxicity_in_any_window_of_unseen_text(spark):
    edge_case_labels = [
        (None, 1),
        (1, None),
        (901, 0),
        (902, 1),
        (904, 0),
        (904, 0),
        (12345, 1),
    ]
    model = fit_toxicity(
        make_documents(spark, TRAINING + EDGE_CASE_ROWS),
        labels(spark, LABELS + edge_case_labels),
    )
    toxic_texts = [
        make_text_with_insults(1000, 100, 3),
        make_text_with_insults(1001, 20, 3).upper(),
        f"{make_text_with_insults(1002, 20_000, 0)} {make_text_with_insults(1003, 30, 8)}",
    ]
    rows = [
        *enumerate(
            [
                *toxic_texts,
                make_text_with_insults(1004, 100, 0),
                make_text_with_insults(1005, 20_000, 0),
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    results = score_toxicity(make_documents(spark, rows), model).collect()
    assert len(results) == len(rows) and all(0 <= row.toxicity <= 1 for row in results)
    assert {row.text for row in results if row.is_toxic} == set(toxic_texts)


def code(word: str) -> bytes:
    word_hash, stem_hash = (
        xxhash.xxh3_64_intdigest(part.encode()) for part in (word, word[:5])
    )
    return word_hash.to_bytes(8, "little") + (2**64 - 1 - stem_hash).to_bytes(
        8, "little"
    )


def reference_score(text: str, model) -> float:
    words = text.split()
    windows = [
        b"".join(map(code, words[start : start + 64])) + b"-" * 64
        for start in range(0, len(words), 64)
    ]

    def compute_savings(dictionaries) -> list[int]:
        ordinary_compressor = _build_compressor(dictionaries.ordinary)
        toxic_compressor = _build_compressor(dictionaries.toxic)
        return [
            len(ordinary_compressor.compress(window))
            - len(toxic_compressor.compress(window))
            for window in windows
        ] or [0]

    class_savings = compute_savings(model.by_class)
    sharpened_savings = [max(n, 0) for n in compute_savings(model.sharpened)]
    n_windows = max(len(words) / 64, 1)
    features = (
        max(class_savings),
        sum(class_savings) / n_windows,
        max(sharpened_savings),
        sum(sharpened_savings) / n_windows,
        sum(sharpened_savings),
    )
    weighted_sum = sum(
        weight * math.copysign(math.log1p(abs(n)), n)
        for weight, n in zip(model.weights, features)
    )
    return 1 / (1 + math.exp(-model.intercept - weighted_sum))


@pytest.mark.parametrize("size", [10, 300])
def test_trains_dictionary_per_class_and_scores_match_reference(spark, size):
    model = fit_toxicity(
        make_documents(spark, TRAINING[:size]), labels(spark, LABELS[:size])
    )
    dictionaries = [
        model.by_class.toxic,
        model.by_class.ordinary,
        model.sharpened.toxic,
    ]
    assert all(content.startswith(b"\x37\xa4\x30\xec") for content in dictionaries)
    insult_counts = [
        sum(code(word)[:8] in content or code(word)[8:] in content for word in INSULTS)
        for content in dictionaries
    ]
    assert insult_counts[0] > insult_counts[1] == 0

    unseen_docs = make_documents(
        spark,
        enumerate(
            [
                "",
                make_text_with_insults(1000, 9, 1),
                make_text_with_insults(1001, 200, 0),
                make_text_with_insults(1002, 200, 6),
            ]
        ),
    )
    for row in score_toxicity(unseen_docs, model).collect():
        assert row.toxicity == pytest.approx(reference_score(row.text, model))


def test_detects_unseen_inflections_of_an_insult(spark):
    def make_inflected_text(seed: int, stem: str) -> str:
        return " ".join(
            [
                make_text_with_insults(seed, 80, 0),
                *(stem + suffix for suffix in make_random_text(5000 + seed, 3).split()),
            ]
        )

    training_rows = [
        (doc_id, make_inflected_text(doc_id, "fopdood" if toxic else "garden"))
        for doc_id, toxic in LABELS
    ]
    model = fit_toxicity(make_documents(spark, training_rows), labels(spark, LABELS))
    unseen_docs = make_documents(
        spark,
        [
            (1, make_inflected_text(1001, "fopdood")),
            (2, make_inflected_text(1002, "garden")),
        ],
    )
    assert collect_sorted_tuples(
        score_toxicity(unseen_docs, model), "doc_id", "is_toxic"
    ) == [(1, True), (2, False)]


def test_toxic_near_duplicates_do_not_make_benign_words_toxic(spark):
    benign_words = make_random_text(1, 60).split()
    near_duplicates = [
        (1000 + seed, replace_random_words(" ".join(benign_words + INSULTS), 1, seed))
        for seed in range(60)
    ]
    model = fit_toxicity(
        make_documents(spark, TRAINING + near_duplicates),
        labels(spark, LABELS + [(row[0], 1) for row in near_duplicates]),
    )
    assert (
        not score_toxicity(
            make_documents(spark, [(1, " ".join(benign_words[::-1]))]), model
        )
        .first()
        .is_toxic
    )


@pytest.mark.parametrize(
    "rows, share",
    [([], 0.1), ([(1, 0), (2, 0), (3, 0)], 0.025), ([(1, 0), (1, 1)], 0.55)],
)
def test_scores_fall_back_to_smoothed_prior_without_both_classes(spark, rows, share):
    docs = make_documents(spark, TRAINING[:5])
    scores = score_toxicity(docs, fit_toxicity(docs, labels(spark, rows))).collect()
    assert [row.toxicity for row in scores] == pytest.approx([share] * 5)


def test_model_from_bounded_sample_is_independent_of_partitioning(spark):
    docs = make_documents(spark, TRAINING)
    sample_limits = {"max_class_rows": 50, "max_class_bytes": 50_000}
    model = fit_toxicity(docs, labels(spark, LABELS), **sample_limits)
    assert model == fit_toxicity(
        docs.repartition(5), labels(spark, LABELS[::-1]), **sample_limits
    )
    assert model != fit_toxicity(docs, labels(spark, LABELS))


def test_toxicity_scores_are_accurate_on_held_out_labels(spark, data_root):
    data_dir = data_root / "sf0.1"
    scores = queries.toxicity_scores(spark, str(data_dir)).toPandas()
    assert scores["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores["doc_id"]
    ]
    assert (scores["predicted"] == (scores["score"] >= 0.3)).all()
    held_out = scores[scores["held_out"]].merge(
        pd.read_parquet(data_dir / "labels.parquet")
    )
    positive_rate_by_label = held_out.groupby("toxic")["predicted"].mean()
    assert positive_rate_by_label[1] > 0.8 and positive_rate_by_label[0] < 0.02


def test_held_out_labels_do_not_leak_into_scores(spark, sample, tmp_path):
    flipped_labels = pd.read_parquet(f"{sample}/labels.parquet")
    flipped_labels.loc[
        [
            zlib.crc32(str(doc_id).encode()) % 4 == 2
            for doc_id in flipped_labels["doc_id"]
        ],
        "toxic",
    ] ^= 1
    flipped_labels.to_parquet(tmp_path / "labels.parquet")
    shutil.copy(f"{sample}/documents.parquet", tmp_path)
    assert collect_sorted_tuples(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_tuples(queries.toxicity_scores(spark, sample))
