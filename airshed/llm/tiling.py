"""Greedy string tiling of a benchmark item against a text, using rolling Karp-Rabin hashes (Wise, 1993)."""

from bisect import bisect_left
from typing import NamedTuple

import numpy as np

from airshed.llm.words import KARP_RABIN_BASE

INVERSE_BASE = np.uint64(pow(int(KARP_RABIN_BASE), -1, 2**64))


class Tile(NamedTuple):
    item_start: int
    text_start: int
    length: int


class _MarkedSequence:
    """A sequence of word hashes with a mask marking the words already covered by a tile."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.marked = np.zeros(len(words), bool)
        self.sums = np.r_[
            np.uint64(0),
            np.cumsum(words * np.cumprod(np.full(len(words), KARP_RABIN_BASE))),
        ]
        self.shifts = np.cumprod(np.full(len(words), INVERSE_BASE))

    def free_runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every run of ``length`` unmarked words."""
        cumulative_marked = np.r_[0, np.cumsum(self.marked)]
        starts = np.flatnonzero(
            cumulative_marked[length:] == cumulative_marked[:-length]
        )
        return (
            starts,
            (self.sums[starts + length] - self.sums[starts]) * self.shifts[starts],
        )


def _find_first_match(
    item: _MarkedSequence, text: _MarkedSequence, length: int
) -> Tile | None:
    item_starts, item_hashes = item.free_runs(length)
    text_starts, text_hashes = text.free_runs(length)
    for run_index in np.flatnonzero(np.isin(item_hashes, text_hashes)):
        candidate_words = item.words[item_starts[run_index] :][:length]
        for start in text_starts[text_hashes == item_hashes[run_index]]:
            if np.array_equal(candidate_words, text.words[start : start + length]):
                return Tile(int(item_starts[run_index]), int(start), length)
    return None


def greedy_string_tiling(
    item_words: np.ndarray, text_words: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest common unmarked run of at least ``min_match`` words, breaking ties by earliest start."""
    item = _MarkedSequence(item_words)
    text = _MarkedSequence(text_words)
    tiles = []
    length = min(len(item_words), len(text_words))
    while length >= min_match:
        if tile := _find_first_match(item, text, length):
            item.marked[tile.item_start : tile.item_start + length] = True
            text.marked[tile.text_start : tile.text_start + length] = True
            tiles.append(tile)
        else:
            min_unmatched_length = bisect_left(
                range(length),
                True,
                min_match,
                key=lambda size: not _find_first_match(item, text, size),
            )
            length = min_unmatched_length - 1
    return tiles
