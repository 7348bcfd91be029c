"""Executor-side near-duplicate detection: compute MinHash sketches, prune pairs by signature and verify the rest.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from airshed.llm.words import (
    KARP_RABIN_BASE,
    hash_shingles,
    sorted_unique,
    split_by_weight,
)

SHINGLE_BATCH_SIZE = 512
PAIR_BATCH_SIZE = 2**17


@dataclass(frozen=True)
class MinHashConfig:
    """Jaccard similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, banding misses a pair at exactly the threshold about twice in a million, and
    more similar pairs far less often. A pair is pruned once its posterior probability of reaching the
    threshold is below ``miss_probability``.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 48
    band_hashes: int = 5
    batch_hashes: int = 40
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold and the miss probability must lie between 0 and 1."
            )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_hashes

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, so comparisons avoid floating-point rounding."""
        return Fraction(str(self.threshold)).limit_denominator(10**6).as_integer_ratio()

    def checkpoints(self) -> dict[int, int]:
        """Map the cumulative hash count after each batch to its ``least_matches`` cutoff."""
        ends = [*range(self.batch_hashes, self.hashes, self.batch_hashes), self.hashes]
        return {end: self.least_matches(end) for end in ends}

    def least_matches(self, n_compared: int) -> int:
        """Return the minimum number of matches a pair needs in ``n_compared`` hashes to avoid being pruned.

        Under a uniform prior, the probability that the similarity reaches the threshold after ``m`` matches
        is the binomial CDF at ``m`` for ``n_compared + 1`` trials, with the threshold as success probability.
        """
        p = Fraction(str(self.threshold))
        trials = n_compared + 1
        pmf = (
            math.comb(trials, m) * p**m * (1 - p) ** (trials - m)
            for m in range(n_compared)
        )
        return sum(posterior < self.miss_probability for posterior in accumulate(pmf))


def shingle_set(word_hashes: np.ndarray, settings: MinHashConfig) -> np.ndarray:
    """Return the distinct shingle hashes. A nonempty text shorter than the shingle size forms a single shingle."""
    return sorted_unique(
        hash_shingles(
            word_hashes, max(min(len(word_hashes), settings.shingle_words), 1)
        )
    )


def compute_sketches(
    hashed_texts: list[np.ndarray], settings: MinHashConfig
) -> pa.StructArray:
    """Compute each text's shingle set size, shingle set digest and MinHash signature (16 bits per hash)."""
    multipliers = np.array(
        [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(settings.hashes)],
        np.uint32,
    )
    sizes, digests, signatures = [], [], []
    for word_hashes in hashed_texts:
        shingles = shingle_set(word_hashes, settings)
        keys = (shingles >> 32).astype(np.uint32) | 1
        min_hashes = np.full(settings.hashes, 2**32 - 1, np.uint32)
        for start in range(0, len(keys), SHINGLE_BATCH_SIZE):
            np.minimum(
                min_hashes,
                (keys[start : start + SHINGLE_BATCH_SIZE, None] * multipliers).min(
                    axis=0
                ),
                out=min_hashes,
            )
        sizes.append(len(shingles))
        digests.append(xxhash.xxh3_128_digest(shingles))
        signatures.append((min_hashes >> 1).astype(np.uint16).tobytes())
    columns = [
        pa.array(sizes, pa.int64()),
        pa.array(digests, pa.binary()),
        pa.array(signatures, pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "signature"])


def _pairs_within_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs within each group, for consecutive groups of the given sizes."""
    indices = np.arange(sizes.sum())
    pair_counts = np.repeat(np.cumsum(sizes), sizes) - indices - 1
    left = np.repeat(indices, pair_counts)
    return left, left + 1 + np.arange(len(left)) - np.repeat(
        np.cumsum(pair_counts) - pair_counts, pair_counts
    )


def _unpack_signatures(members: pa.StructArray) -> np.ndarray:
    packed = b"".join(members.field("signature").to_numpy(zero_copy_only=False))
    return np.frombuffer(packed, np.uint16).reshape(len(members), -1)


def _prune_pairs(
    pairs: np.ndarray, signatures: np.ndarray, checkpoints: dict[int, int]
) -> np.ndarray:
    """Return the pairs that pass the sequential test, skipping a pair's remaining hashes once it is pruned."""
    matches = np.zeros(pairs.shape[1], np.int64)
    for start, end in pairwise([0, *checkpoints]):
        if not len(matches):
            break
        batch = signatures[:, start:end]
        matches += np.count_nonzero(batch[pairs[0]] == batch[pairs[1]], axis=1)
        keep_mask = matches >= checkpoints[end]
        pairs = pairs.compress(keep_mask, axis=1)
        matches = matches[keep_mask]
    return pairs


def _prune_tiles(
    tiles: pa.RecordBatch, settings: MinHashConfig, checkpoints: dict[int, int]
) -> pa.RecordBatch:
    members = tiles["members"].flatten()
    sizes = tiles["members"].value_lengths().to_numpy()
    node, component, block, side = (
        members.field(name).to_numpy()
        for name in ("node", "component", "block", "side")
    )
    signatures = _unpack_signatures(members)

    pairs = np.stack(_pairs_within_groups(sizes))
    pairs = pairs.compress(
        (component[pairs[0]] != component[pairs[1]])
        & (side[pairs[0]] != side[pairs[1]]),
        axis=1,
    )

    tile_band = np.repeat(tiles["band"].to_numpy(), sizes)
    weights = np.cumprod(np.full(settings.band_hashes, KARP_RABIN_BASE))
    for band, values in enumerate(
        np.hsplit(signatures, settings.bands)[: tile_band.max()]
    ):
        keys = np.where(
            tile_band > band, values @ weights, np.arange(len(members), dtype=np.uint64)
        )
        pairs = pairs.compress(keys[pairs[0]] != keys[pairs[1]], axis=1)

    pairs = _prune_pairs(pairs, signatures, checkpoints)
    blocks, block_indices = np.unique(block, return_inverse=True)
    member_indices, other_block_indices = np.divmod(
        sorted_unique((pairs * len(blocks) + block_indices[pairs[::-1]]).ravel()),
        len(blocks),
    )
    block_pairs = np.sort([block[member_indices], blocks[other_block_indices]], axis=0)
    return pa.record_batch(
        [*block_pairs, node[member_indices]], ["low_block", "high_block", "node"]
    )


def prune(
    batches: Iterator[pa.RecordBatch], settings: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    """Compare each tile's signatures in hash batches and yield the block pairs in which each node must be verified.

    Members are compared only if they differ in both ``side`` and ``component`` and did not collide in an
    earlier band. The remaining candidate pairs themselves are never shuffled.
    """
    checkpoints = settings.checkpoints()
    for tiles in batches:
        sizes = tiles["members"].value_lengths().to_numpy().astype(np.int64)
        for batch_slice in split_by_weight(sizes * (sizes + 8) // 2, PAIR_BATCH_SIZE):
            yield _prune_tiles(tiles[batch_slice], settings, checkpoints)


def _shingles(text: bytes, length: int) -> set[bytes]:
    words = text.lower().split()
    return set(
        map(
            b" ".join, zip(*(words[start:] for start in range(min(length, len(words)))))
        )
    )


def _verify_links(
    members: pa.StructArray, settings: MinHashConfig, checkpoints: dict[int, int]
) -> np.ndarray:
    """Return edges between components that give the same connectivity as all true near-duplicate pairs.

    Pairs that are already connected are skipped.
    """
    texts = members.field("text").to_numpy(zero_copy_only=False)
    signatures = _unpack_signatures(members)
    blocks = members.field("block").to_numpy()
    components = members.field("component").to_numpy()
    shingle_to_id, id_counter = {}, count()

    @cache
    def get_shingle_ids(member: int) -> np.ndarray:
        return np.fromiter(
            map(
                shingle_to_id.setdefault,
                _shingles(texts[member], settings.shingle_words),
                id_counter,
            ),
            np.int32,
        )

    numerator, denominator = settings.ratio
    labels = components.copy()
    in_left_set = np.zeros(sum(map(len, texts)), bool)
    first_block_size = np.count_nonzero(blocks == blocks[0])
    for left in range(first_block_size):
        first_candidate = (
            first_block_size if first_block_size < len(blocks) else left + 1
        )
        unconnected = first_candidate + np.flatnonzero(
            labels[first_candidate:] != labels[left]
        )
        _, candidates = _prune_pairs(
            np.stack([np.full(len(unconnected), left), unconnected]),
            signatures,
            checkpoints,
        )
        if not len(candidates):
            continue
        left_set = get_shingle_ids(left)
        candidate_sets = list(map(get_shingle_ids, candidates.tolist()))
        sizes = np.array(list(map(len, candidate_sets)))
        in_left_set[left_set] = True
        intersection_sizes = np.add.reduceat(
            in_left_set[np.concatenate(candidate_sets)],
            np.cumsum(sizes) - sizes,
            dtype=np.int64,
        )
        in_left_set[left_set] = False
        matches = candidates[
            denominator * intersection_sizes
            >= numerator * (len(left_set) + sizes - intersection_sizes)
        ]
        if len(matches):
            labels_to_merge = labels[np.append(matches, left)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return np.stack([components, labels])[:, components != labels]


def verify(
    batches: Iterator[pa.RecordBatch], settings: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    """Verify the remaining candidate pairs using the exact Jaccard similarity of their shingle sets.

    Each row's ``members`` holds one or two blocks, ordered by block.
    """
    checkpoints = settings.checkpoints()
    for batch in batches:
        edges = np.hstack(
            [
                _verify_links(members.values, settings, checkpoints)
                for members in batch["members"]
            ]
        )
        yield pa.record_batch(list(edges), ["node", "component"])
