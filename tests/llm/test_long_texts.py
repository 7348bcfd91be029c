"""Check that every operator processes multi-megabyte text without truncation. The credential used here is fake."""

import pyarrow as pa
import pytest

from airshed.llm import bpe, quality, sharding
from airshed.llm.decontamination import find_leaks
from airshed.llm.line_dedup import remove_repeated_units
from airshed.llm.near_duplicates import group_near_duplicates
from airshed.llm.secret_scan import scan_secrets
from airshed.llm.suffix_dedup import remove_repeated_substrings
from airshed.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import make_documents, make_random_text, table
from tests.llm.test_bpe import build_reference_encoder
from tests.llm.test_toxicity import LABELS, TRAINING, labels, make_text_with_insults
from tests.support import collect_sorted_tuples

WORDS = 450_000
TAIL = make_random_text(2, 96)


@pytest.fixture(scope="module")
def long() -> str:
    return make_random_text(1, WORDS) + "\n"


@pytest.fixture(scope="module")
def docs(spark, long):
    """Return two documents: a short passage and a long text that ends with the same passage."""
    return make_documents(spark, [(1, TAIL), (2, long + TAIL)])


def test_sharding(docs, long, tmp_path):
    written = sharding.write_shards(
        sharding.assign_shards(docs, ["a", "b"], table_size=7), str(tmp_path / "shards")
    )
    assert collect_sorted_tuples(written, "doc_id", "text") == [
        (1, TAIL),
        (2, long + TAIL),
    ]


def test_secret_scan(spark, long):
    (secret,) = (
        scan_secrets(make_documents(spark, [(1, f"{long}password = made-up-value")]))
        .first()
        .secrets
    )
    assert (secret.start, secret.end) == (len(long), len(long) + 24)


def test_bpe_encoding(docs, long):
    encoded = bpe.encode(
        docs.filter("doc_id = 2"), bpe.serialise_model(bpe.read_ranks())
    ).toArrow()
    assert encoded["token_ids"].to_pylist() == [
        build_reference_encoder(bpe.read_ranks())(long + TAIL)
    ]


def test_line_deduplication(docs, long):
    assert collect_sorted_tuples(
        remove_repeated_units(docs), "doc_id", "kept_text"
    ) == [(1, TAIL), (2, long)]


def test_contamination_detection(spark, docs):
    result = find_leaks(
        docs.filter("doc_id = 2"),
        table(spark, [(7, TAIL)], item_id=pa.int64(), text=pa.string()),
    )
    assert [tuple(tile) for leak in result.first().leaks for tile in leak.tiles] == [
        (0, WORDS, 96)
    ]


def test_toxicity_scoring(spark):
    model = fit_toxicity(make_documents(spark, TRAINING), labels(spark, LABELS))
    benign_text = make_text_with_insults(1000, WORDS, 0)
    scored = score_toxicity(
        make_documents(
            spark,
            [
                (1, benign_text),
                (2, f"{benign_text} {make_text_with_insults(1001, 30, 8)}"),
            ],
        ),
        model,
    )
    assert collect_sorted_tuples(scored, "doc_id", "is_toxic") == [
        (1, False),
        (2, True),
    ]


def test_substring_deduplication(docs, long):
    assert collect_sorted_tuples(
        remove_repeated_substrings(docs), "doc_id", "kept_bytes"
    ) == [(1, b""), (2, long.encode())]


def test_quality_metrics(docs):
    assert collect_sorted_tuples(quality.measure(docs), "n_words", "base_failed") == [
        (96, False),
        (WORDS + 96, False),
    ]


def test_near_duplicate_grouping(spark, long):
    rows = [(1, long), (2, long + TAIL), (3, long[: len(long) // 2])]
    assert collect_sorted_tuples(
        group_near_duplicates(make_documents(spark, rows)), "doc_id", "component_id"
    ) == [(1, 1), (2, 1), (3, 3)]
