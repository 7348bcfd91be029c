"""Column-wise suffix array construction for a string collection, within a single task.

Implements Bauer, Cox and Rosone (2013) with the longest common prefix (LCP) extension of Cox et al. (2016).
Each iteration extends every string by one symbol to the left, and inserts the new suffixes into the
collection's Burrows-Wheeler transform in one sequential pass over its segments. Suffixes are
range-partitioned into segments by their first byte, and only one segment is loaded at a time.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
from pyarrow import fs

SEGMENT_SYMBOLS = 2**20
# A segment is an array of sorted suffixes. Each row holds the start offset, the LCP with the previous suffix,
# and the preceding byte (the BWT symbol). A row is 64 bits wide, so it can be copied as one machine word.
ROW_DTYPE = np.dtype(
    [("start", np.int32), ("prefix", np.uint16), ("symbol", np.uint16)]
)
MAX_STRING_BYTES = np.iinfo(np.uint16).max


class _SegmentFiles:
    """Segment store keyed by segment number, with one sequentially written and read file per segment."""

    def __init__(self, filesystem: fs.FileSystem, folder: str):
        self.system, self.folder = filesystem, folder

    def __setitem__(self, number: int, segment: np.ndarray) -> None:
        with self.system.open_output_stream(f"{self.folder}/{number}") as file:
            file.write(segment.view(np.uint8))

    def __getitem__(self, number: int) -> np.ndarray:
        with self.system.open_input_file(f"{self.folder}/{number}") as file:
            return np.frombuffer(file.read(), ROW_DTYPE)


def resolve_arrow_uri(hadoop_uri: str) -> str:
    """The shared folder as PyArrow names it. Raises unless that can open it, whether or not files will be needed."""
    uri = re.sub(r"^s3[an]://", "s3://", hadoop_uri)
    try:
        filesystem, path = fs.FileSystem.from_uri(uri)
        filesystem.get_file_info(path)
    except (ValueError, OSError, NotImplementedError) as error:
        raise ValueError(
            f"Segment files need a shared folder that PyArrow can open, unlike {hadoop_uri}."
        ) from error
    return uri


@contextmanager
def _segment_store(count: int, shared_folder: str) -> Iterator[dict | _SegmentFiles]:
    """Yield an in-memory store for a single segment, otherwise one in a temporary directory deleted on exit."""
    if count == 1:
        yield {}
        return
    filesystem, temp_dir = fs.FileSystem.from_uri(
        f"{shared_folder}/segments-{uuid.uuid4().hex}"
    )
    filesystem.create_dir(temp_dir)
    try:
        yield _SegmentFiles(filesystem, temp_dir)
    finally:
        filesystem.delete_dir(temp_dir)


def _insert_suffixes(
    segment: np.ndarray, rows: np.ndarray, suffixes: np.ndarray, next_lcps: np.ndarray
) -> np.ndarray:
    """Insert ``suffixes`` at the indices ``rows``, and update the LCP of the suffix following each."""
    is_existing = np.ones(len(segment) + len(rows), bool)
    is_existing[rows] = False
    packed = np.empty(len(is_existing), np.int64)
    packed[is_existing], packed[rows] = segment.view(np.int64), suffixes.view(np.int64)
    merged = packed.view(ROW_DTYPE)
    has_next = rows + 1 < len(packed)
    merged["prefix"][rows[has_next] + 1] = next_lcps[has_next]
    return merged


def _common_prefix_lengths(
    lcps: np.ndarray, start_rows: np.ndarray, end_rows: np.ndarray
) -> np.ndarray:
    """Return the LCP of each pair of rows, computed as the range minimum of ``lcps`` over (start, end]."""
    # In descending order, the gaps between the ranges are reversed intervals, which reduceat skips.
    order = np.argsort(-start_rows)
    minima = np.empty(len(start_rows), np.int64)
    minima[order] = np.minimum.reduceat(
        lcps, np.column_stack([start_rows[order] + 1, end_rows[order]]).ravel()
    )[::2]
    return np.minimum(minima, lcps[end_rows])


def _extend_suffixes(
    segment: np.ndarray, rows: np.ndarray, byte_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Extend the suffixes at ``rows`` left by one byte, and rank each among the suffixes starting with that byte.

    ``byte_counts`` counts each byte in the earlier segments, and is returned updated with this segment. For
    each suffix, the result holds its start, its rank, and its LCPs with its two neighbours. The LCPs come
    from the nearest rows with the same symbol. A neighbour in another segment shares only the new byte.
    """
    # NumPy's stable sort uses radix sort for bytes. It groups the rows by symbol and preserves their order.
    bwt = segment["symbol"].astype(np.uint8)
    order = np.argsort(bwt, kind="stable")
    is_selected = np.zeros(len(segment), bool)
    is_selected[rows] = True
    positions = np.flatnonzero(is_selected.take(order))
    rows = order[positions]
    symbols = segment["symbol"][rows]
    bounds = np.append(
        np.searchsorted(bwt, np.arange(256, dtype=np.uint8), sorter=order), len(segment)
    )

    has_neighbour = np.concatenate(
        [positions > bounds[symbols], positions + 1 < bounds[symbols + 1]]
    )
    pair_starts = np.concatenate([positions - 1, positions])[has_neighbour]
    lcps = np.ones(2 * len(rows), np.int64)
    lcps[has_neighbour] += _common_prefix_lengths(
        segment["prefix"], order[pair_starts], order[pair_starts + 1]
    )
    ranks = byte_counts[symbols] + positions - bounds[symbols]
    return np.concatenate([segment["start"][rows] - 1, ranks, lcps]).reshape(
        4, -1
    ), byte_counts + np.diff(bounds)


def build_suffix_array(
    strings: Sequence[bytes], shared_folder: str, segment_symbols: int = SEGMENT_SYMBOLS
) -> Iterator[np.ndarray]:
    """Yield all suffixes of ``strings`` in sorted order, one segment at a time, empty suffixes first.

    Suffixes are offsets into the concatenated strings, each followed by an end marker, and LCPs never
    include a marker. A string is added when the column index reaches its length, so all strings finish
    in the same iteration. Equal suffixes are ordered with the longer string's first.
    """
    text = np.frombuffer(b"\0".join([*strings, b""]), np.uint8)
    lengths = np.array([len(string) for string in strings])
    ends = np.cumsum(lengths + 1) - 1
    frequencies = np.bincount(text, minlength=256)
    byte_to_segment = (np.cumsum(frequencies) - frequencies) // segment_symbols
    boundary_bytes = np.flatnonzero(np.diff(byte_to_segment)) + 1
    segment_numbers = range(len(boundary_bytes) + 1)

    with _segment_store(len(segment_numbers), shared_folder) as segments:
        for number in segment_numbers:
            segments[number] = np.empty(0, ROW_DTYPE)
        extended, byte_counts, marker_count = (
            [np.empty((4, 0), np.int64)],
            np.zeros(256, np.int64),
            0,
        )

        for column in range(lengths.max(), -1, -1):
            new_ends = ends[lengths == column]
            marker_count += len(new_ends)
            bucket_starts = marker_count + np.cumsum(byte_counts) - byte_counts
            starts, ranks, prev_lcps, next_lcps = np.hstack(extended)
            first_bytes = text[starts]
            extended_suffixes = [
                bucket_starts[first_bytes] + ranks,
                starts,
                prev_lcps * (ranks > 0),
                next_lcps * (ranks + 1 < byte_counts[first_bytes]),
            ]
            empty_suffixes = [
                np.arange(marker_count - len(new_ends), marker_count),
                new_ends,
                0 * new_ends,
                0 * new_ends,
            ]
            new_suffixes = np.hstack([empty_suffixes, extended_suffixes])
            rows, starts, prev_lcps, next_lcps = new_suffixes.take(
                np.argsort(new_suffixes[0]), axis=1
            )
            inserted = np.empty(len(rows), ROW_DTYPE)
            inserted["start"], inserted["prefix"], inserted["symbol"] = (
                starts,
                prev_lcps,
                text[starts - 1],
            )

            extended, byte_counts = [], np.zeros(256, np.int64)
            segment_offsets = [0, *bucket_starts[boundary_bytes]]
            for number, span in enumerate(
                pairwise([*np.searchsorted(rows, segment_offsets), len(rows)])
            ):
                row_slice = slice(*span)
                local_rows = rows[row_slice] - segment_offsets[number]
                segments[number] = segment = _insert_suffixes(
                    segments[number],
                    local_rows,
                    inserted[row_slice],
                    next_lcps[row_slice],
                )
                next_suffixes, byte_counts = _extend_suffixes(
                    segment, local_rows, byte_counts
                )
                extended.append(next_suffixes)

        for number in segment_numbers:
            yield segments[number]


def find_repeated_spans(
    strings: Sequence[bytes],
    length: int,
    shared_folder: str,
    segment_symbols: int = SEGMENT_SYMBOLS,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the string index, start and end of each run of ``length``-byte windows that occur more than once."""
    offsets = np.cumsum([0, *(len(string) + 1 for string in strings)])
    is_repeated = np.zeros(offsets[-1], np.int8)
    for segment in build_suffix_array(strings, shared_folder, segment_symbols):
        rows = np.flatnonzero(segment["prefix"] >= length)
        is_repeated[segment["start"][rows]] = is_repeated[
            segment["start"][rows - 1]
        ] = 1
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=0)).reshape(-1, 2).T
    )
    string_indices = np.searchsorted(offsets, run_starts, "right") - 1
    return (
        string_indices,
        run_starts - offsets[string_indices],
        run_ends - offsets[string_indices] + length - 1,
    )
