"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

The longest contiguous match between two token sequences becomes a tile, and the search repeats on the
unmarked tokens. Tiles can appear in any order, so a passage still matches after its sentences have been
reordered, and no token is counted twice. Tokens are well-mixed unsigned 64-bit integers.
"""

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE_BASE = np.uint64(pow(int(_BASE), -1, 2**64))


class Tile(NamedTuple):
    """A contiguous span of tokens that occurs in both sequences."""

    pattern_start: int
    text_start: int
    length: int


class RunningHash:
    """Prefix sums over a sequence of unsigned integers, used to compute the Karp-Rabin hash of any span."""

    def __init__(self, values: np.ndarray):
        powers, self._inverse_powers = (
            np.full(len(values), base).cumprod() for base in (_BASE, _INVERSE_BASE)
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        (values * powers).cumsum(out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each ``[start, end)`` span. Equal spans have equal hashes regardless of position."""
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]


def window_hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """Return the Karp-Rabin hash of every sliding window. Intended for short windows."""
    window_count = max(len(tokens) - length + 1, 0)
    hashes = tokens[:window_count]
    for offset in range(1, length):
        hashes = hashes * _BASE + tokens[offset : offset + window_count]
    return hashes


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_length: int) -> list[Tile]:
    """Return tiles of at least ``min_length``, longest first; ties go to the earliest in pattern, then in text.

    The longest match is found by binary search on its length. Matching pairs are never enumerated, since for
    repetitive sequences the cost would be the product of their lengths.
    """
    sequences = _Sequence(pattern), _Sequence(text)

    def has_no_match(length: int) -> bool:
        return not np.isin(
            *(sequence.free_windows(length)[1] for sequence in sequences)
        ).any()

    tiles = []
    lengths = range(min_length, min(len(pattern), len(text)) + 1)
    while no_match_index := bisect_left(lengths, True, key=has_no_match):
        tiles.extend(_mark_tiles(*sequences, lengths[no_match_index - 1]))
        lengths = lengths[: no_match_index - 1]
    return tiles


class _Sequence:
    """A token sequence with a mask marking the tokens already covered by a tile."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._hashes = RunningHash(tokens)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of windows that contain no marked tokens."""
        marked_before = np.append(0, np.cumsum(self.marked))
        starts = np.flatnonzero(marked_before[length:] == marked_before[:-length])
        return starts, self._hashes.of(starts, starts + length)


def _mark_tiles(pattern: _Sequence, text: _Sequence, length: int) -> Iterator[Tile]:
    """Mark and yield matches of the given length, skipping any that overlap an existing tile."""
    text_starts, text_hashes = text.free_windows(length)
    pattern_starts, pattern_hashes = pattern.free_windows(length)
    in_text = np.isin(pattern_hashes, text_hashes)
    for pattern_start, window_hash in zip(
        pattern_starts[in_text].tolist(), pattern_hashes[in_text]
    ):
        pattern_span = slice(pattern_start, pattern_start + length)
        if pattern.marked[pattern_span].any():
            continue
        for text_start in text_starts[text_hashes == window_hash]:
            text_span = slice(text_start, text_start + length)
            if not text.marked[text_span].any() and np.array_equal(
                pattern.tokens[pattern_span], text.tokens[text_span]
            ):
                pattern.marked[pattern_span] = text.marked[text_span] = True
                yield Tile(pattern_start, int(text_start), length)
                break
