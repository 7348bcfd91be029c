import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm import bwt, queries, suffix_dedup
from airshed.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_random_words,
    make_random_text,
)


def brute_force(texts: list[str | None], window: int) -> dict:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[offset : offset + window]
        for data in encoded
        for offset in range(len(data) - window + 1)
    )
    results = {}
    for text, data in zip(texts, encoded):
        removed_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - window + 1):
            if counts[data[offset : offset + window]] > 1:
                removed_mask[offset : offset + window] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        results[text] = (
            [(run[0], run[-1] + 1) for run in runs],
            np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
        )
    return results


def assert_matches_brute_force(spark, rows, window, **options):
    expected = brute_force([text for _, text in rows], window)
    results = remove_repeated_substrings(
        make_documents(spark, rows), window, **options
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        assert (list(map(tuple, row.removed)), row.kept_bytes) == expected[row.text]
    if "passage_bytes" in options:
        expected_passages = brute_force(
            [text for _, text in rows], options["passage_bytes"]
        )
        assert [row.has_repeat for row in results] == [
            bool(expected_passages[row.text][0]) for row in results
        ]
        assert any(row.has_repeat and not row.removed for row in results)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 97, 98, 255]), max_size=14).map(bytes),
        min_size=1,
        max_size=6,
    ),
    st.sampled_from([8, 1000]),
)
def test_build_suffix_array_sorts_suffixes_and_computes_lcp(
    tmp_path_factory, strings, segment_symbols
):
    segment_dir = tmp_path_factory.mktemp("segments")
    starts = np.cumsum([0, *(len(string) + 1 for string in strings)])
    expected = sorted(
        (string[offset:], -len(string), start + offset)
        for string, start in zip(strings, starts)
        for offset in range(len(string) + 1)
    )
    rows = np.concatenate(
        list(bwt.build_suffix_array(strings, str(segment_dir), segment_symbols))
    )
    suffix_array = rows["start"]
    lcp_array = rows["prefix"]
    bwt_symbols = rows["symbol"]

    assert suffix_array.tolist() == [start for *_, start in expected]
    assert lcp_array.tolist() == [
        0,
        *(
            len(os.path.commonprefix([a[0], b[0]]))
            for a, b in zip(expected, expected[1:])
        ),
    ]
    assert bwt_symbols.tolist() == [
        b"\0".join([*strings, b""])[start - 1] for *_, start in expected
    ]
    assert not list(segment_dir.iterdir())


@pytest.mark.parametrize(
    "options", [{}, {"passage_bytes": 200}], ids=["one length", "two lengths"]
)
def test_handles_near_duplicates_shared_passages_periodic_texts_and_edge_cases(
    spark, options
):
    passage = make_random_text(1, 120)
    original = make_random_text(2, 600, per_line=600)
    texts = [
        f"{make_random_text(3, 80)} {passage} {make_random_text(4, 50)}",
        f"{passage}{make_random_text(5, 70)}",
        original,
        *(replace_random_words(original, 4, seed) for seed in range(3)),
        f"{make_random_text(6, 90)}|{make_random_text(7, 30)}|{make_random_text(6, 90)}",
        "a" * 400,
        "b" * 401,
        "xyz" * 135,
        "é" * 40_000,
        "<" + "q" * 399 + ">",
        "(" + "q" * 399 + ")",
        *(
            f"{make_random_text(seed, 20)} {make_random_text(8, 51)} {make_random_text(seed + 1, 20)}"
            for seed in (10, 12)
        ),
        *(
            f"{pad_char * 50}{make_random_text(size, 60).replace('é', 'e')[:size]}{pad_char * 50}"
            for size in (199, 200)
            for pad_char in "01"
        ),
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *EDGE_CASE_ROWS], 400, **options
    )


def test_unsupported_shared_folder_fails_fast(spark, monkeypatch):
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: "elsewhere://store/shared"
    )
    with pytest.raises(ValueError, match="shared folder"):
        remove_repeated_substrings(make_documents(spark, []))


def test_skewed_anchors_and_segment_files_match_brute_force(spark):
    rng = random.Random(0)
    noise = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(160)]
    texts = [
        f"{prefix}shared-middle{suffix}"
        for prefix, suffix in zip(noise[::2], noise[1::2])
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), 20, max_anchor_fragments=2, segment_symbols=64
    )


def test_repeat_flags_match_brute_force_with_skewed_anchors(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("abcd", k=30)) for _ in range(120)]
    texts = [f"{text[:15]}shared-middle{text[15:]}" for text in texts]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), 60, passage_bytes=18, max_anchor_fragments=20
    )


def test_exact_duplicate_gets_one_span_per_fragment_regardless_of_variant_count(
    spark, tmp_path
):
    original = make_random_text(2, 300, per_line=300)
    texts = [original] * 3 + [
        replace_random_words(original, 3, seed) for seed in range(10)
    ]
    strings_df = make_documents(spark, enumerate(texts)).selectExpr(
        "doc_id AS key", "binary(text) AS bytes"
    )
    search = suffix_dedup._RepeatSearch(
        400, suffix_dedup.MAX_ANCHOR_FRAGMENTS, bwt.SEGMENT_SYMBOLS, 2, str(tmp_path)
    )
    spans = (
        search.repeats(strings_df, [320])
        .filter("key = 0")
        .select("start", "end")
        .collect()
    )
    fragments = suffix_dedup._iter_fragments(original.encode(), 400, 320)
    assert sorted(map(tuple, spans)) == [
        (offset, offset + length) for _, _, offset, length, _ in fragments
    ]


def test_repeated_substrings_query_matches_brute_force(spark, data_root):
    docs = pq.read_table(data_root / "sf0.001/documents.parquet").to_pydict()
    expected = brute_force(docs["text"], 400)
    text_by_id = dict(zip(docs["doc_id"], docs["text"]))
    results = queries.repeated_substrings(spark, str(data_root / "sf0.001")).collect()
    assert len(results) == len(text_by_id) and any(row.n_removed for row in results)
    expected_passages = brute_force(docs["text"], 200)
    for doc_id, *metrics, has_repeat in results:
        assert has_repeat == bool(expected_passages[text_by_id[doc_id]][0])
        size, (spans, kept_bytes) = (
            len(text_by_id[doc_id].encode()),
            expected[text_by_id[doc_id]],
        )
        assert metrics == [
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        ]
