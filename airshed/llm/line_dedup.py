"""Deduplicate lines or paragraphs across a corpus by grouping on digests of their normalized text.

Line matching misses passages pasted into the middle of a line, so every fixed-length word n-gram (a
"soft line") is also a deduplication unit. Because one starts at every word, soft lines are first compared
in bulk. A soft line's anchor is its minimizer, the smallest hash of a shorter shingle inside it, and
consecutive soft lines that share an anchor form a fragment. Equal soft lines have equal anchors, so a
fragment with a unique anchor has no duplicates, and a later copy of a fragment is removed entirely.
Soft lines are compared individually only when neither shortcut applies.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.columns import merge_spans, mask_spans, text_or_empty
from airshed.llm.frames import document_key, join_results, stored
from airshed.llm.words import (
    SLICE_BYTES,
    hash_shingles,
    hash_words,
    normalize_text,
    sorted_unique,
    split_by_weight,
)
from airshed.operators.skew import join_groups, sort_merge_join

# A separator is included in the unit it terminates.
LINE_SEPARATOR = r"\n"
PARAGRAPH_SEPARATOR = r"\n(?:[ \t\r]*\n)+"

CONTENT_KEY = ["anchor", "digest"]
OCCURRENCE_COLUMNS = [*CONTENT_KEY, "start", "end"]
SPAN_COLUMNS = ["document", "start", "end"]


@dataclass(frozen=True)
class SegmentationConfig:
    """Settings for splitting text into units, which are normalized to lowercase words joined by single spaces.

    Every unit with at least one word is compared. Units without words, such as blank lines, are skipped.
    Soft lines fully cover every repeated passage of at least ``soft_line_words`` words; 0 disables them.
    """

    ending: str = LINE_SEPARATOR
    soft_line_words: int = 20


class _TokenizedText:
    """A text with the hashes and offsets of its words."""

    def __init__(self, text: str, normalized_text: str, hashes: np.ndarray):
        self.text, self.hashes = text, hashes
        in_word = np.frombuffer(
            f" {normalized_text} ".encode("utf-32-le"), np.uint32
        ) != ord(" ")
        self.starts, self.ends = (
            np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
        )

    def digests(self, start_indices: np.ndarray, end_indices: np.ndarray) -> np.ndarray:
        """Return each word range's digest as two 64-bit halves. Non-fragment units use the first as their anchor."""
        digests = [
            xxhash.xxh3_128_digest(self.hashes[a:b])
            for a, b in zip(start_indices.tolist(), end_indices.tolist())
        ]
        return np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T


def _find_fragments(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return each fragment's anchor and its start and exclusive end word indices.

    The soft lines in a fragment all contain the anchor's words, so they all overlap.
    """
    if not 0 < length <= len(hashes):
        return np.empty((3, 0), np.int64)
    anchor_words = (length + 2) // 3
    anchors = hash_shingles(hashes, anchor_words).view(np.int64)
    min_indices = sliding_window_view(anchors, length - anchor_words + 1).argmin(axis=1)
    min_indices += np.arange(len(min_indices))
    bounds = np.concatenate(
        [
            [0],
            np.flatnonzero(min_indices[1:] != min_indices[:-1]) + 1,
            [len(min_indices)],
        ]
    )
    return np.array(
        [anchors[min_indices[bounds[:-1]]], bounds[:-1], bounds[1:] + length - 1]
    )


def _extract_lines_and_fragments(
    words: _TokenizedText, units: SegmentationConfig
) -> np.ndarray:
    """Return the anchors, digests and start and end offsets of a text's lines (or paragraphs) and fragments."""
    offsets = np.array(
        [
            0,
            *(match.end() for match in re.finditer(units.ending, words.text)),
            len(words.text),
        ]
    )
    word_bounds = np.searchsorted(words.starts, offsets)
    nonempty = np.flatnonzero(word_bounds[1:] > word_bounds[:-1])
    anchors, start_indices, end_indices = _find_fragments(
        words.hashes, units.soft_line_words
    )
    return np.hstack(
        [
            [
                *words.digests(word_bounds[nonempty], word_bounds[nonempty + 1]),
                offsets[nonempty],
                offsets[nonempty + 1],
            ],
            [
                anchors,
                words.digests(start_indices, end_indices)[1],
                words.starts[start_indices],
                words.ends[end_indices - 1],
            ],
        ]
    )


def _extract_soft_lines(
    words: _TokenizedText, spans: list[dict], length: int
) -> np.ndarray:
    """Return the anchors, digests and start and end offsets of all soft lines contained in one of the spans."""
    bounds = np.searchsorted(
        words.starts, [(span["start"], span["end"]) for span in spans]
    ).tolist()
    indices = sorted_unique(
        np.concatenate([np.arange(start, end - length + 1) for start, end in bounds])
    )
    return np.array(
        [
            *words.digests(indices, indices + length),
            words.starts[indices],
            words.ends[indices + length - 1],
        ]
    )


def _extract_occurrences(
    docs: DataFrame, extractor: Callable[..., np.ndarray], *extra_columns: str
) -> DataFrame:
    """Return one row per unit found by ``extractor``, which receives the tokenized text and ``extra_columns``."""

    @F.arrow_udf("array<struct<anchor: long, digest: long, start: int, end: int>>")
    def extract_units(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in split_by_weight(
                pc.binary_length(batch.field("text")).to_numpy(), SLICE_BYTES
            ):
                texts, *extra_arrays = batch[batch_slice].flatten()
                normalized = normalize_text(texts)
                tokenized = map(
                    _TokenizedText,
                    texts.to_pylist(),
                    normalized.to_pylist(),
                    hash_words(normalized),
                )
                extracted = list(
                    map(
                        extractor,
                        tokenized,
                        *(array.to_pylist() for array in extra_arrays),
                    )
                )
                columns = map(
                    np.ascontiguousarray,
                    np.hstack(extracted),
                    [np.int64, np.int64, np.int32, np.int32],
                )
                offsets = [0, *accumulate(units.shape[1] for units in extracted)]
                yield pa.ListArray.from_arrays(
                    offsets,
                    pa.StructArray.from_arrays(list(columns), OCCURRENCE_COLUMNS),
                )

    doc_units = docs.select(
        "rank",
        "document",
        extract_units(F.struct("text", *extra_columns)).alias("units"),
    )
    # Materialize as primitive arrays, which take less space than one row per unit.
    packed = stored(
        doc_units.select(
            "rank",
            "document",
            *(F.col("units")[name].alias(name) for name in OCCURRENCE_COLUMNS),
        )
    )
    return packed.select(
        "rank", "document", F.inline(F.arrays_zip(*OCCURRENCE_COLUMNS))
    )


def _filter_shared_anchors(df: DataFrame) -> DataFrame:
    anchor_counts = stored(
        df.groupBy("anchor").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return join_groups(df, anchor_counts, ["anchor"], "left_semi")


def _split_originals_and_duplicates(
    occurrences: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Split the units with a non-unique anchor into first occurrences and duplicates.

    ``is_later`` is true for a duplicate unless it overlaps its original, which starts at ``original_start``.
    """
    candidates = stored(_filter_shared_anchors(occurrences))
    sort_key = F.struct(F.col("rank").isNull().alias("unranked"), "rank", *SPAN_COLUMNS)
    groups = stored(
        candidates.groupBy(*CONTENT_KEY).agg(
            F.count("*").alias("size"), F.min(sort_key).alias("earliest")
        )
    )
    with_earliest = join_groups(
        candidates.drop("rank"), groups.filter("size > 1"), CONTENT_KEY
    )
    duplicates = with_earliest.filter(
        "document != earliest.document OR start != earliest.start"
    ).selectExpr(
        *SPAN_COLUMNS,
        "document != earliest.document OR start >= earliest.end AS is_later",
        "earliest.start AS original_start",
    )
    return groups.select(
        "anchor", *(f"earliest.{name}" for name in SPAN_COLUMNS)
    ), stored(duplicates)


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("document").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )


def _find_duplicate_spans(
    docs: DataFrame, text: Column, units: SegmentationConfig, rank: Column
) -> DataFrame:
    """Return the ``spans`` to remove from each ``document`` that contains duplicate text."""
    ranked = docs.select(
        rank.alias("rank"), document_key().alias("document"), text.alias("text")
    )
    originals, duplicates = _split_originals_and_duplicates(
        _extract_occurrences(ranked, partial(_extract_lines_and_fragments, units=units))
    )

    # A soft line's first occurrence is never in a later copy of a fragment, so only search the other fragments.
    overlapping = duplicates.filter("NOT is_later").select(
        "document", "original_start", "end"
    )
    candidate_spans = stored(
        _collect_spans_by_document(
            _filter_shared_anchors(originals).select(SPAN_COLUMNS).union(overlapping)
        )
    )
    soft_line_extractor = partial(_extract_soft_lines, length=units.soft_line_words)
    _, soft_line_duplicates = _split_originals_and_duplicates(
        _extract_occurrences(
            sort_merge_join(ranked, candidate_spans, ["document"]),
            soft_line_extractor,
            "spans",
        )
    )

    spans = _collect_spans_by_document(
        duplicates.union(soft_line_duplicates).filter("is_later")
    )
    return stored(spans.withColumn("spans", merge_spans(F.col("spans"))))


def remove_repeated_units(
    docs: DataFrame,
    units: SegmentationConfig = SegmentationConfig(),
    rank: Column | None = None,
) -> DataFrame:
    """Add ``kept_text``, the text without units that occur earlier, and ``removed``, the spans of those units.

    Occurrences are ordered by ``rank`` (default ``doc_id``, nulls last), then by id, a deterministic text
    order, and position. Within a text, the earlier occurrence must not overlap the duplicate. Offsets are
    zero-based, end-exclusive code point offsets into the original text. Rows with the same id and text count
    as one document and get the same result. Null text is treated as empty. Long texts are never truncated.
    """
    text = F.make_valid_utf8(text_or_empty())
    duplicate_spans = _find_duplicate_spans(
        docs, text, units, F.col("doc_id") if rank is None else rank
    )
    with_spans = join_results(
        docs,
        document_key(),
        duplicate_spans,
        lambda result: {"removed": F.coalesce(result["spans"], F.array())},
    )
    return with_spans.withColumn("kept_text", mask_spans(text, F.col("removed"), ""))
