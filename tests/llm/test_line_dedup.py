import random

import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from airshed.llm import queries
from airshed.llm.line_dedup import (
    PARAGRAPH_SEPARATOR,
    SegmentationConfig,
    remove_repeated_units,
)
from tests.llm.support import EDGE_CASE_ROWS, make_documents, make_random_text
from tests.support import collect_sorted_tuples

LINE = "Subscribe to our newsletter for 10 more stories"
WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")


def lines(text: str):
    for line in regex.finditer(r"[^\n]*\n|[^\n]+", text):
        if normalised := " ".join(WORD.findall(line[0].lower())):
            yield normalised, *line.span()


def make_ngram_splitter(length: int):
    def iter_ngrams(text: str):
        words = list(WORD.finditer(text))
        normalised = [word[0].lower() for word in words]
        for i in range(len(words) - length + 1):
            yield " ".join(normalised[i : i + length]), words[i].start(), words[
                i + length - 1
            ].end()

    return iter_ngrams


def find_duplicate_spans(rows: list[tuple], units) -> dict:
    """Map each row to the character ranges of units that duplicate an earlier occurrence."""
    first_seen, duplicate_spans = {}, {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        duplicate_spans[row] = []
        for normalised, start, end in units(row[1] or ""):
            first_row, first_end = first_seen.setdefault(normalised, (row, end))
            if first_row != row or start >= first_end:
                duplicate_spans[row].append(range(start, end))
    return duplicate_spans


def removed_offsets(spans: list, text: str, kept_text: str) -> set[int]:
    offsets = {offset for start, end in spans for offset in range(start, end)}
    assert all(
        previous.end < current.start for previous, current in zip(spans, spans[1:])
    )
    assert kept_text == "".join(
        character for offset, character in enumerate(text) if offset not in offsets
    )
    return offsets


def test_removes_duplicate_lines_ignoring_case_and_punctuation(spark, monkeypatch):
    monkeypatch.setattr("airshed.operators.skew.MAX_GROUP_ROWS", 10)
    texts = [
        f"{LINE}\nYes.\n{LINE}",
        f"é😀İ\n  {LINE.upper()}!!\r\nYes.\n\n{LINE.replace('10', '11')}\n",
        f"{LINE}\n" * 5000,
        *(
            f"{make_random_text(seed, 24)}\n{LINE}\n{make_random_text(seed + 1, 12)}"
            for seed in range(40)
        ),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (None, LINE)]
    expected = find_duplicate_spans(rows, lines)
    deduplicated = remove_repeated_units(
        make_documents(spark, rows), SegmentationConfig(soft_line_words=0)
    ).collect()
    assert len(deduplicated) == len(rows) and expected[0, texts[0]] == [range(53, 100)]
    for row in deduplicated:
        removed = removed_offsets(row.removed, row.text or "", row.kept_text)
        assert removed == set().union(*expected[row.doc_id, row.text])


def test_keeps_only_first_occurrence_of_short_line(spark):
    rows = [
        (1, "All rights reserved.\n\nA\n---\na\n"),
        (2, "New.\n\nALL RIGHTS RESERVED\n---\nA"),
        (3, "new"),
    ]
    deduplicated = remove_repeated_units(make_documents(spark, rows))
    assert collect_sorted_tuples(deduplicated, "doc_id", "kept_text") == [
        (1, "All rights reserved.\n\nA\n---\n"),
        (2, "New.\n\n---\n"),
        (3, ""),
    ]


def test_removes_inline_duplicate_passage_from_all_but_first_document(spark):
    passages = [make_random_text(seed, 40, per_line=40) for seed in range(30)] * 2
    texts = [
        f"{make_random_text(100 + i, 30)} {passage} {make_random_text(200 + i, 5)}"
        for i, passage in enumerate(passages)
    ]
    for row in remove_repeated_units(
        make_documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    ).collect():
        if row.doc_id in range(30, 60):
            ((start, end),) = row.removed
            assert (
                row.text[start:end] in passages[row.doc_id]
                and len(row.text[start:end].split()) >= 20
            )
        else:
            assert row.kept_text == (row.text or "")


def test_removes_exact_span_of_duplicates_with_at_least_twenty_words(spark):
    passages = {
        length: make_random_text(length, length, per_line=length)
        for length in range(19, 60)
    }
    rows = [
        (n, f"{make_random_text(100 + n, 30)} {passage} {make_random_text(200 + n, 5)}")
        for n, passage in passages.items()
    ]
    rows += [
        (
            100 + n,
            f"{make_random_text(300 + n, 7)} {passage} {make_random_text(400 + n, 30)}",
        )
        for n, passage in passages.items()
    ]
    deduplicated = remove_repeated_units(make_documents(spark, rows)).collect()
    removed = {
        row.doc_id: [row.text[start:end] for start, end in row.removed]
        for row in deduplicated
        if row.removed
    }
    assert removed == {100 + length: [passages[length]] for length in range(20, 60)}


@pytest.mark.parametrize("length", [5, 20])
def test_removes_only_non_overlapping_repeats_from_periodic_and_spliced_texts(
    spark, monkeypatch, length
):
    monkeypatch.setattr("airshed.operators.skew.MAX_GROUP_ROWS", 50)
    rng = random.Random(length)
    texts = [
        (make_random_text(period, period).split() * 70)[: rng.randint(length, 70)]
        for period in range(1, 30)
    ]
    texts += [
        rng.choices(["a", "é", "O!\n"], [9, 3, 1], k=rng.randint(1, 200))
        for _ in range(60)
    ]
    for _ in range(60):
        texts.append(
            [
                word
                for part in rng.sample(texts, 3)
                for word in part[rng.randrange(9) : rng.randrange(60)]
            ]
        )
    rows = [
        (doc_id, " ".join(words))
        for doc_id, words in enumerate(rng.sample(texts, len(texts)))
    ]
    line_spans = find_duplicate_spans(rows, lines)
    ngram_spans = find_duplicate_spans(rows, make_ngram_splitter(length))
    deduplicated = remove_repeated_units(
        make_documents(spark, rows + rows[:20]),
        SegmentationConfig(soft_line_words=length),
    ).collect()
    assert len(deduplicated) == len(rows) + 20
    for row in deduplicated:
        removed = removed_offsets(row.removed, row.text, row.kept_text)
        assert removed == set().union(
            *line_spans[row.doc_id, row.text], *ngram_spans[row.doc_id, row.text]
        )


def test_deduplicates_paragraphs_with_custom_rank(spark):
    paragraph = make_random_text(1, 24)
    rows = [
        (1, f"{paragraph}\n\n\nThe end."),
        (2, f"A start.\n\n{' '.join(paragraph.split())}"),
        (3, make_random_text(1, 12)),
    ]
    deduplicated = remove_repeated_units(
        make_documents(spark, rows),
        SegmentationConfig(PARAGRAPH_SEPARATOR),
        rank=-F.col("doc_id"),
    )
    assert collect_sorted_tuples(deduplicated, "doc_id", "kept_text") == [
        (1, "The end."),
        *rows[1:],
    ]


def test_keeps_shared_line_once_when_doc_ids_collide(spark):
    deduplicated = remove_repeated_units(
        make_documents(spark, [(1, f"a\n{LINE}"), (1, f"b\n{LINE}")])
    ).collect()
    assert sorted(LINE in row.kept_text for row in deduplicated) == [False, True]


def test_job_removes_duplicate_lines_and_passages_and_preserves_unique_text(
    spark, data_root
):
    docs = pq.read_table(data_root / "sf0.001/documents.parquet").to_pydict()
    texts = dict(zip(docs["doc_id"], docs["text"]))
    line_spans, ngram20_spans, ngram40_spans = (
        find_duplicate_spans(list(texts.items()), units)
        for units in (lines, make_ngram_splitter(20), make_ngram_splitter(40))
    )
    deduplicated = queries.deduplicate_lines(
        spark, str(data_root / "sf0.001")
    ).collect()
    assert len(deduplicated) == len(texts)
    for row in deduplicated:
        key = (row.doc_id, texts[row.doc_id])
        removed = removed_offsets(row.removed, key[1], row.text)
        assert removed == set().union(*line_spans[key], *ngram20_spans[key])
        assert all(removed.intersection(span) for span in ngram40_spans[key])
        assert (row.n_spans, row.n_removed_chars) == (len(row.removed), len(removed))
