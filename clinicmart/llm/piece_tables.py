"""Fixed-size, array-backed hash tables for vectorised lookup of short pre-tokens (pieces).

The tables are direct-mapped: each piece has one possible slot. Slots store the piece itself as a 16-byte key
rather than its hash, so there are no false positives. Pieces too long for a key are never stored.
"""

import numpy as np
import pyarrow as pa

from clinicmart.llm.workers import binary_array, bytes_and_offsets

_KEY_DTYPE = np.dtype([("head", "<u8"), ("tail", "<u8")])
_VOTE_DTYPE = np.dtype([("key", _KEY_DTYPE), ("lead", "<i8")])
_MAX_PIECE_BYTES = _KEY_DTYPE.itemsize - 1
_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class LengthTable:
    """Lookup table from piece to token count, with ``2 ** bits`` slots. On a collision, the first piece is kept."""

    def __init__(self, pieces: pa.Array, lengths: np.ndarray, bits: int):
        self._bits = bits
        self._keys = np.zeros(2**bits, _KEY_DTYPE)
        self._lengths = np.zeros(2**bits, np.uint8)
        keys = _pack_keys(pieces)
        valid_indices = np.flatnonzero(
            _is_untruncated(keys) & (lengths <= np.iinfo(np.uint8).max)
        )
        slots, first_indices = np.unique(
            _hash_to_slots(keys[valid_indices], bits), return_index=True
        )
        self._keys[slots], self._lengths[slots] = (
            keys[valid_indices[first_indices]],
            lengths[valid_indices[first_indices]],
        )

    def look_up(self, pieces: pa.Array) -> np.ndarray:
        """Return the token count of each piece, or 0 if it is not in the table."""
        keys = _pack_keys(pieces)
        slots = _hash_to_slots(keys, self._bits)
        return self._lengths.take(slots) * (self._keys.take(slots) == keys)


class FrequentPieces:
    """Finds frequent pieces in bounded memory using a per-slot majority vote (Boyer and Moore, 1981).

    Each slot stores one candidate piece and a counter (``lead``). Each batch adds the candidate's occurrences
    to the counter and subtracts those of the most frequent colliding piece. A piece more than twice as frequent
    as all others in its slot combined therefore ends up as the candidate.
    """

    def __init__(self, bits: int):
        self._bits = bits
        self._standings = np.zeros(2**bits, _VOTE_DTYPE)

    def add(self, pieces: pa.Array) -> None:
        """Count each element of ``pieces`` as one occurrence."""
        unique_pieces, counts = pieces.value_counts().flatten()
        keys = _pack_keys(unique_pieces)
        self._vote(
            keys[_is_untruncated(keys)], counts.to_numpy()[_is_untruncated(keys)]
        )

    def leaders(self) -> pa.Array:
        """Return the candidate pieces whose counter is greater than 1."""
        frequent_entries = self._standings[self._standings["lead"] > 1]
        keys = (
            np.ascontiguousarray(frequent_entries["key"])
            .view(np.uint8)
            .reshape(-1, _KEY_DTYPE.itemsize)
        )
        sizes = keys[:, -1].astype(np.int64)
        return binary_array(
            keys[np.arange(_KEY_DTYPE.itemsize) < sizes[:, None]],
            np.append(0, np.cumsum(sizes)),
        )

    def _vote(self, keys: np.ndarray, votes: np.ndarray) -> None:
        candidates = self._standings["key"]
        counters = self._standings["lead"]
        slots = _hash_to_slots(keys, self._bits)
        is_candidate = candidates[slots] == keys
        counters[slots[is_candidate]] += votes[is_candidate]

        collision_indices = np.flatnonzero(~is_candidate)[
            np.argsort(-votes[~is_candidate])
        ]
        collision_slots, top_indices = np.unique(
            slots[collision_indices], return_index=True
        )
        collision_indices = collision_indices[top_indices]
        margins = counters[collision_slots] - votes[collision_indices]
        candidates[collision_slots[margins < 0]] = keys[collision_indices[margins < 0]]
        counters[collision_slots] = np.abs(margins)


def _pack_keys(pieces: pa.Array) -> np.ndarray:
    """Pack each piece into a key: its first 15 bytes, zero-padded, followed by a length byte."""
    content, offsets = bytes_and_offsets(pieces)
    starts = offsets[:-1]
    sizes = np.minimum(np.diff(offsets), _MAX_PIECE_BYTES + 1)
    padded = np.append(content, np.zeros(_KEY_DTYPE.itemsize, np.uint8))
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    keys = np.empty(len(starts), _KEY_DTYPE)
    keys["head"] = uint64_windows[starts] & _PREFIX_MASKS[np.minimum(sizes, 8)]
    keys["tail"] = (
        uint64_windows[starts + 8] & _PREFIX_MASKS[np.clip(sizes - 8, 0, 7)]
        | sizes.astype(np.uint64) << 56
    )
    return keys


def _is_untruncated(keys: np.ndarray) -> np.ndarray:
    return keys["tail"] >> 56 <= _MAX_PIECE_BYTES


def _hash_to_slots(keys: np.ndarray, bits: int) -> np.ndarray:
    return (
        (keys["head"] * _GOLDEN_RATIO ^ keys["tail"]) * _GOLDEN_RATIO >> (64 - bits)
    ).view(np.int64)
