"""Executor-side helpers that tokenize Arrow batches of text into 64-bit word hashes."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2**20
KARP_RABIN_BASE = np.uint64(0x9E3779B97F4A7C15)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into contiguous slices whose total weight, excluding the last item, is at most ``limit``."""
    slice_ids = (np.cumsum(weights, dtype=np.int64) - weights) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def slice_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Split text batches into slices of about 1 MB to bound downstream memory use."""
    for texts in batches:
        for row_slice in split_by_weight(
            pc.binary_length(texts).to_numpy(), SLICE_BYTES
        ):
            yield texts[row_slice]


def normalize_text(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace everything but letters, marks and digits with spaces, keeping character offsets."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{M}\p{N} ]", " ")


def _hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def _tokenize_and_hash(
    texts: pa.Array, hash_vocabulary: Callable[[pa.Array], np.ndarray]
) -> list[np.ndarray]:
    tokens = pc.ascii_split_whitespace(texts)
    words = tokens.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    nonempty_indices = np.flatnonzero(
        pc.binary_length(words.dictionary).to_numpy()[codes]
    )
    hashes = hash_vocabulary(words.dictionary).take(codes[nonempty_indices], axis=0)
    return [
        hashes[start:end]
        for start, end in pairwise(
            np.searchsorted(nonempty_indices, tokens.offsets.to_numpy()).tolist()
        )
    ]


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Split each text on ASCII whitespace and return its word hashes."""
    return _tokenize_and_hash(texts, _hash_strings)


def hash_stems(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Return one row per word for each text: the word hash and a separate hash of its first ``length`` characters."""

    def hash_with_stems(words: pa.Array) -> np.ndarray:
        return np.column_stack(
            [
                _hash_strings(words),
                ~_hash_strings(pc.utf8_slice_codeunits(words, 0, length)),
            ]
        )

    return _tokenize_and_hash(texts, hash_with_stems)


def hash_shingles(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the Karp-Rabin hash of every shingle of ``length`` words, in order."""
    n_shingles = max(len(word_hashes) - length + 1, 0)
    hashes = word_hashes[:n_shingles].copy()
    for offset in range(1, length):
        hashes *= KARP_RABIN_BASE
        hashes += word_hashes[offset : offset + n_shingles]
    return hashes


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values. Several times faster than ``np.unique`` on short arrays."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
