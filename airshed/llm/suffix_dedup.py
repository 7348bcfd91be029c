"""Exact deduplication of long byte substrings across a corpus, using suffix arrays built column by column.

A corpus-wide suffix array would not fit in one task, so sliding windows are partitioned by content. A window's
anchor (minimizer) is the minimum hash of its fixed-length substrings, and consecutive windows with the same
anchor form a fragment. Equal windows have equal anchors, so a collection holding all of an anchor's fragments
contains all their repeats. Fragments are deduplicated first, and anchors with a single non-periodic fragment
are skipped. Skewed anchors are repartitioned using longer anchors, up to the full window length.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.bwt import (
    MAX_STRING_BYTES,
    SEGMENT_SYMBOLS,
    resolve_arrow_uri,
    find_repeated_spans,
)
from airshed.llm.columns import map_gaps, let, merge_spans, text_or_empty
from airshed.llm.frames import document_key, join_results, stored
from airshed.llm.words import KARP_RABIN_BASE, slice_batches
from airshed.operators.skew import join_groups
from airshed.runtime import get_shared_folder, estimate_partitions

MIN_BYTES = 400
PASSAGE_BYTES = 200  # About 50 three-letter words, including spaces.
MAX_ANCHOR_FRAGMENTS = 512
COLLECTION_BYTES = 2**18
HASHED_BYTES = 2**15
TAG_START = b"\xff"  # This byte never occurs in valid UTF-8.
TAG_BYTES = 6  # Large enough for any collection offset in hexadecimal.

FRAGMENT_KEY = ["anchor", "digest"]


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts needed to cover ``width`` items by repeatedly combining an array with a shifted copy."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


def _window_anchors(data: bytes, window: int, anchor_bytes: int) -> np.ndarray:
    """Return the minimum hash over the substrings of length ``anchor_bytes`` in each sliding window.

    A substring's hash is the sum of its 8-byte n-gram hashes, so all hashes come from a single prefix sum.
    """
    width = min(anchor_bytes, 8)
    ngram_hashes = np.ndarray(
        len(data) - width + 1, "<u8", data + bytes(8), strides=1
    ) << 8 * (8 - width)
    ngram_hashes ^= ngram_hashes >> 32
    ngram_hashes *= KARP_RABIN_BASE
    ngram_hashes ^= ngram_hashes >> 29
    prefix_sums = np.zeros(len(ngram_hashes) + 1, np.uint64)
    np.cumsum(ngram_hashes * KARP_RABIN_BASE, out=prefix_sums[1:])
    min_hashes = (
        prefix_sums[anchor_bytes - width + 1 :]
        - prefix_sums[: width - anchor_bytes - 1]
    ).view(np.int64)
    for step in _doubling_steps(window - anchor_bytes + 1):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
    return min_hashes


def _digest(fragment: bytes) -> int:
    """Return a signed 64-bit hash that distinguishes fragments with the same anchor."""
    return xxhash.xxh3_64_intdigest(fragment) - 2**63


def _periodic_stride(data: bytes, offset: int, window: int) -> int:
    """Return the windows per fragment for a long run around ``offset``. Whole periods yield identical fragments."""
    repeat_offset = data.find(
        data[offset : offset + window], offset + 1 + window // 8, offset + 2 * window
    )
    return repeat_offset - offset if repeat_offset >= 0 else window


def _iter_fragments(
    data: bytes, window: int, anchor_bytes: int
) -> Iterator[tuple[int, int, int, int, bool]]:
    """Yield each fragment's anchor, digest, offset and length, and whether it may contain duplicate windows.

    A fragment has at most ``window`` windows, so they all share an overlap. If two are equal, that overlap recurs.
    """
    for block_start in range(0, len(data) - window + 1, HASHED_BYTES):
        anchors = _window_anchors(
            data[block_start : block_start + HASHED_BYTES + window - 1],
            window,
            anchor_bytes,
        )
        run_starts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()]
        for anchor, (run_start, run_end) in zip(
            anchors[run_starts].tolist(), pairwise([*run_starts, len(anchors)])
        ):
            stride = (
                window
                if run_end - run_start <= window
                else _periodic_stride(
                    data, block_start + (run_start + run_end) // 2, window
                )
            )
            for start in range(block_start + run_start, block_start + run_end, stride):
                num_windows = min(stride, block_start + run_end - start)
                fragment = data[start : start + num_windows + window - 1]
                is_periodic = (
                    fragment.find(fragment[num_windows - 1 : window], num_windows) >= 0
                )
                yield anchor, _digest(fragment), start, len(fragment), is_periodic


def _split_into_fragments(strings: Column, window: int, anchor_bytes: int) -> Column:
    field_names = [*FRAGMENT_KEY, "offset", "length", "periodic"]

    @F.arrow_udf(
        "array<struct<anchor: long, digest: long, offset: int, length: int, periodic: boolean>>"
    )
    def split_strings(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(batches):
            fragment_lists = [
                list(_iter_fragments(data, window, anchor_bytes))
                for data in batch.to_pylist()
            ]
            columns = (
                np.array(list(chain.from_iterable(fragment_lists)), np.int64)
                .reshape(-1, len(field_names))
                .T
            )
            typed_columns = map(
                np.ascontiguousarray,
                columns,
                [np.int64, np.int64, np.int32, np.int32, bool],
            )
            offsets = [0, *accumulate(map(len, fragment_lists))]
            yield pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(list(typed_columns), field_names)
            )

    return split_strings(strings)


def _compact_fragments(
    fragments: list[bytes], tag_id: int, window: int, anchor_bytes: int
) -> list[bytes] | None:
    """Replace the first occurrence of the shared anchor in each fragment with a short tag.

    Return None if that occurrence is not inside every window, or if a fragment contains ``TAG_START``.
    The tag starts with a byte absent from the fragments, so windows are equal afterwards only if they were before.
    """
    anchor_offset = _window_anchors(fragments[0], anchor_bytes, anchor_bytes).argmin()
    anchor = fragments[0][anchor_offset : anchor_offset + anchor_bytes]
    for fragment in fragments:
        if (
            not len(fragment) - window <= fragment.find(anchor) <= window - anchor_bytes
            or TAG_START in fragment
        ):
            return None
    return [
        fragment.replace(anchor, TAG_START + b"%0*x" % (TAG_BYTES - 1, tag_id), 1)
        for fragment in fragments
    ]


def _pack_collections(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[tuple[bool, list]]:
    """Pack whole anchor groups into lists of (anchor, digest, string), yielding each with a compaction flag.

    Processing cost is quadratic in string length, so fragments are compacted where possible.
    """
    buffers = defaultdict(list)
    buffer_sizes = Counter()
    for group in chain.from_iterable(batch.to_pylist() for batch in batches):
        compacted = _compact_fragments(
            group["strings"], buffer_sizes[True], window, anchor_bytes
        )
        is_compacted = compacted is not None
        strings = compacted or group["strings"]
        buffers[is_compacted] += zip(
            repeat(group["anchor"]), map(_digest, group["strings"]), strings
        )
        buffer_sizes[is_compacted] += sum(map(len, strings))
        if buffer_sizes[is_compacted] >= COLLECTION_BYTES:
            yield is_compacted, buffers.pop(is_compacted)
            buffer_sizes[is_compacted] = 0
    yield from buffers.items()


def _search_collections(
    batches: Iterator[pa.RecordBatch],
    window: int,
    anchor_bytes: int,
    folder: str,
    segment_symbols: int,
) -> Iterator[pa.RecordBatch]:
    """Find each fragment's repeated spans using the suffix array of its collection."""
    for is_compacted, collection in _pack_collections(batches, window, anchor_bytes):
        bytes_saved = anchor_bytes - TAG_BYTES if is_compacted else 0
        anchors, digests, strings = zip(*collection)
        fragment_indices, starts, ends = find_repeated_spans(
            strings, window - bytes_saved, folder, segment_symbols
        )
        columns = [
            np.take(anchors, fragment_indices),
            np.take(digests, fragment_indices),
            starts,
            ends + bytes_saved,
        ]
        yield pa.record_batch(columns, [*FRAGMENT_KEY, "start", "end"])


def _fragment_aggregates() -> list[Column]:
    return [F.count("*").alias("size"), F.max("periodic").alias("periodic")]


def _deduplicate_fragments(fragments_df: DataFrame) -> DataFrame:
    """Return one row per distinct fragment, with an ``example`` location and its occurrence count as ``size``."""
    return stored(
        fragments_df.groupBy(*FRAGMENT_KEY).agg(
            F.min(F.struct("key", "offset", "length")).alias("example"),
            *_fragment_aggregates(),
        )
    )


def _find_recurring_anchors(fragments_df: DataFrame) -> DataFrame:
    """Return each ``anchor`` that has multiple fragments or a periodic one, with its fragment count as ``size``."""
    return stored(
        fragments_df.groupBy("anchor")
        .agg(*_fragment_aggregates())
        .filter("size > 1 OR periodic")
        .drop("periodic")
    )


@dataclass(frozen=True)
class _RepeatSearch:
    """Repeated substring search over a DataFrame with ``key`` and ``bytes`` columns."""

    window: int
    max_anchor_fragments: int
    segment_symbols: int
    tasks: int
    folder: str

    def anchor_lengths(self, initial_fraction: float) -> list[int]:
        """Return the anchor lengths to try, from a fraction of the window up. Shorter ones give fewer, longer fragments."""
        return sorted(
            {int(self.window * initial_fraction), self.window * 9 // 10, self.window}
        )

    def repeats(
        self, strings_df: DataFrame, anchor_lengths: Sequence[int]
    ) -> DataFrame:
        """Return the ``key``, ``start`` and ``end`` of spans that together cover exactly the repeated windows.

        All windows in a fragment overlap, so its spans are merged into one before joining back to its occurrences.
        """
        fragments_df = self._shared_cuts(strings_df, anchor_lengths[0])
        distinct_df = _deduplicate_fragments(fragments_df)
        duplicates_df = distinct_df.filter("size > 1").selectExpr(
            *FRAGMENT_KEY, "0L AS start", "example.length AS end"
        )
        spans_df = duplicates_df.union(
            self._runs_of_variants(
                distinct_df,
                _find_recurring_anchors(distinct_df),
                strings_df,
                anchor_lengths,
            )
        )

        merged_spans_df = spans_df.groupBy(*FRAGMENT_KEY).agg(
            F.min("start").alias("start"), F.max("end").alias("end")
        )
        spans_with_counts_df = stored(
            merged_spans_df.join(
                distinct_df.select(*FRAGMENT_KEY, "size"), FRAGMENT_KEY
            )
        )
        occurrences_df = join_groups(
            fragments_df.drop("length"), spans_with_counts_df, FRAGMENT_KEY
        )
        return occurrences_df.selectExpr(
            "key", "offset + start AS start", "offset + end AS end"
        )

    def holders(
        self, strings_df: DataFrame, anchor_lengths: Sequence[int]
    ) -> DataFrame:
        """Return the ``key`` of each string that contains a repeated window.

        Strings with a duplicate fragment already qualify, so suffix sorting runs only for the remaining strings' anchors.
        """
        fragments_df = self._shared_cuts(strings_df, anchor_lengths[0])
        distinct_df = _deduplicate_fragments(fragments_df)
        matched_keys_df = stored(
            join_groups(
                fragments_df, distinct_df.filter("size > 1"), FRAGMENT_KEY, "left_semi"
            )
            .select("key")
            .distinct()
        )
        candidates_df = stored(
            distinct_df.filter("size = 1")
            .select(*FRAGMENT_KEY, "example.key")
            .join(matched_keys_df, "key", "anti")
        )
        anchors_df = stored(
            _find_recurring_anchors(distinct_df).join(
                candidates_df.select("anchor").distinct(), "anchor"
            )
        )
        spans_df = self._runs_of_variants(
            distinct_df, anchors_df, strings_df, anchor_lengths
        )
        return matched_keys_df.union(
            stored(
                candidates_df.join(spans_df, FRAGMENT_KEY, "left_semi")
                .select("key")
                .distinct()
            )
        )

    def _runs_of_variants(
        self,
        distinct_df: DataFrame,
        anchors_df: DataFrame,
        strings_df: DataFrame,
        anchor_lengths: Sequence[int],
    ) -> DataFrame:
        """Find spans repeated within or across the distinct fragments of the given anchors."""
        candidates_df = self._with_bytes(
            join_groups(
                distinct_df.select(*FRAGMENT_KEY, "example.*"), anchors_df, ["anchor"]
            ),
            strings_df,
        )
        is_skewed = F.col("size") > self.max_anchor_fragments
        if len(anchor_lengths) == 1 or anchors_df.filter(is_skewed).isEmpty():
            return self._sort_suffixes(candidates_df, anchor_lengths[0])
        candidates_df = stored(candidates_df)
        skewed_df = candidates_df.filter(is_skewed).select(
            F.struct(*FRAGMENT_KEY).alias("key"), "bytes"
        )
        skewed_spans_df = self.repeats(skewed_df, anchor_lengths[1:]).select(
            "key.*", "start", "end"
        )
        return skewed_spans_df.union(
            self._sort_suffixes(candidates_df.filter(~is_skewed), anchor_lengths[0])
        )

    def _shared_cuts(self, strings_df: DataFrame, anchor_bytes: int) -> DataFrame:
        """Return the locations of fragments with a recurring anchor, without shuffling any text."""
        # Checkpoint cost scales with row count, so store one array of fragments per string.
        fragment_arrays_df = stored(
            strings_df.select(
                "key",
                _split_into_fragments(F.col("bytes"), self.window, anchor_bytes).alias(
                    "cuts"
                ),
            )
        )
        fragments_df = fragment_arrays_df.select("key", F.inline("cuts"))
        return stored(
            join_groups(
                fragments_df,
                _find_recurring_anchors(fragments_df),
                ["anchor"],
                "left_semi",
            )
        )

    @staticmethod
    def _with_bytes(fragments_df: DataFrame, strings_df: DataFrame) -> DataFrame:
        """Extract each fragment's bytes from its source string, joining each string only once."""
        fragments_by_key_df = fragments_df.groupBy("key").agg(
            F.collect_list(F.struct(*FRAGMENT_KEY, "size", "offset", "length")).alias(
                "wanted"
            )
        )

        def add_bytes(data: Column, fragment: Column) -> Column:
            return fragment.withField(
                "bytes", F.substring(data, fragment["offset"] + 1, fragment["length"])
            )

        fragments_with_bytes = let(
            F.col("bytes"),
            lambda data: F.transform(
                "wanted", lambda fragment: add_bytes(data, fragment)
            ),
        )
        sources_df = strings_df.join(fragments_by_key_df, "key").dropDuplicates(["key"])
        return sources_df.select(F.inline(fragments_with_bytes)).select(
            *FRAGMENT_KEY, "size", "bytes"
        )

    def _sort_suffixes(self, fragments_df: DataFrame, anchor_bytes: int) -> DataFrame:
        # Use a fixed partition count: AQE sizes partitions by bytes, which would underestimate the compute cost.
        partitioned_df = fragments_df.repartition(self.tasks, "anchor")
        grouped_df = partitioned_df.groupBy("anchor").agg(
            F.collect_set("bytes").alias("strings")
        )
        search_kwargs = {
            "window": self.window,
            "anchor_bytes": anchor_bytes,
            "segment_symbols": self.segment_symbols,
        }
        search_partition = partial(
            _search_collections, folder=self.folder, **search_kwargs
        )
        return grouped_df.mapInArrow(
            search_partition, "anchor long, digest long, start long, end long"
        )


def _remove_spans(data: Column, spans: Column) -> Column:
    parts = map_gaps(
        spans,
        F.length(data),
        lambda start, length: F.substring(data, start + 1, length).cast("string"),
    )
    return F.array_join(parts, "").cast("binary")


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    passage_bytes: int | None = None,
    max_anchor_fragments: int = MAX_ANCHOR_FRAGMENTS,
    segment_symbols: int = SEGMENT_SYMBOLS,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that is repeated within or across documents.

    Adds ``removed``, the maximal spans as zero-based, end-exclusive byte offsets, and ``kept_bytes``.
    All occurrences are removed, and a span boundary may split a multi-byte character. Each row is a separate
    document regardless of its id, so duplicate rows count as repeats. Text shorter than ``min_bytes`` is kept,
    and null is treated as empty. Text of any length is searched in full, since it is distributed as fragments.

    If ``passage_bytes`` is set, also adds ``has_repeat``: whether a substring of that shorter length repeats, even
    if it is not removed. The shared folder must be accessible to PyArrow, which is validated up front.
    """
    if not 2 <= (passage_bytes or min_bytes) <= min_bytes <= MAX_STRING_BYTES // 2:
        raise ValueError(
            f"Both lengths must be from 2 to {MAX_STRING_BYTES // 2}, and passage_bytes the lesser."
        )
    get_shared_folder(docs.sparkSession)
    # The fully qualified URI includes the file system scheme even if the configured path omits it.
    folder = resolve_arrow_uri(docs.sparkSession.sparkContext.getCheckpointDir())
    search = _RepeatSearch(
        min_bytes,
        max_anchor_fragments,
        segment_symbols,
        estimate_partitions(docs),
        folder,
    )
    text_bytes = text_or_empty().cast("binary")
    eligible_df = docs.filter(F.octet_length("text") >= (passage_bytes or min_bytes))
    strings_df = eligible_df.select(
        document_key().alias("key"), text_bytes.alias("bytes")
    )
    if passage_bytes:
        prefilter = replace(search, window=passage_bytes)
        matched_keys_df = prefilter.holders(strings_df, prefilter.anchor_lengths(1 / 2))
        # A document with no repeat of the shorter length cannot contain a longer one.
        strings_df = stored(strings_df.join(matched_keys_df, "key", "left_semi"))
    # Prefiltered documents are few but highly repetitive, so short fragments save more in sorting than they add in shuffling.
    spans_df = search.repeats(
        strings_df, search.anchor_lengths(4 / 5 if passage_bytes else 2 / 3)
    )

    span = F.struct(
        F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end")
    )
    spans_by_doc_df = spans_df.groupBy("key").agg(
        F.sort_array(F.collect_set(span)).alias("spans")
    )
    merged_spans_df = stored(
        spans_by_doc_df.withColumn("spans", merge_spans(F.col("spans")))
    )

    def build_result_columns(result: Column) -> dict[str, Column]:
        repeat_flag = {"has_repeat": result.isNotNull()} if passage_bytes else {}
        return {"removed": F.coalesce(result["spans"], F.array()), **repeat_flag}

    results_df = (
        matched_keys_df.join(merged_spans_df, "key", "left")
        if passage_bytes
        else merged_spans_df
    )
    annotated_df = join_results(docs, document_key(), results_df, build_result_columns)
    return annotated_df.withColumn(
        "kept_bytes",
        let(text_bytes, lambda data: _remove_spans(data, F.col("removed"))),
    )
