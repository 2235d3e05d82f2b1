"""Simple-8b: word-aligned packing of unsigned integers (Anh and Moffat, 2010).

The top 4 bits of each 64-bit word are a selector, which gives the number of values in the 60-bit payload.
A value wider than 60 bits is escaped: an escape word stores its top 4 bits, and the next word stores the
rest. Every word is self-describing, so any run of whole blocks can be decoded with vectorised operations.
"""

import numpy as np

PAYLOAD_BITS = 60
ESCAPE = 0

# Values per word and bits per value, by selector. Selector 1 is a run of zeros.
COUNTS = (0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
BITS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_SINGLE_VALUE_SELECTOR = len(COUNTS) - 1
_COUNT_BY_SELECTOR = np.array(COUNTS, np.uint8)
_PAYLOAD_MASK = (1 << PAYLOAD_BITS) - 1
_END_OF_BLOCK = 255


def pack(values: np.ndarray, block_size: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned integers and return the packed words and the word offset of each block."""
    offsets, selectors = _choose_words(values, block_size)
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        starts = offsets[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(COUNTS[selector]):
            payload |= values[slot:][starts].astype(np.uint64) << (
                slot * BITS[selector]
            )
        words[word_indices] |= payload & _PAYLOAD_MASK

    single_value_indices = np.flatnonzero(selectors == _SINGLE_VALUE_SELECTOR)
    top_bits = values[offsets[single_value_indices]].astype(np.uint64) >> PAYLOAD_BITS
    if top_bits.any():
        escape_indices = single_value_indices[top_bits > 0]
        words = np.insert(
            words, escape_indices, top_bits[top_bits > 0] | ESCAPE << PAYLOAD_BITS
        )
        offsets = np.insert(offsets, escape_indices, offsets[escape_indices])
    return words, np.searchsorted(offsets, np.arange(0, len(values), block_size))


def unpack(words: np.ndarray) -> np.ndarray:
    """Decode packed words into unsigned 64-bit integers."""
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    counts = _COUNT_BY_SELECTOR[selectors].astype(np.int64)
    offsets = np.cumsum(counts) - counts
    values = np.empty(counts.sum(), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        starts = offsets[word_indices]
        payload = words[word_indices]
        bits = BITS[selector]
        for slot in range(COUNTS[selector]):
            values[slot:][starts] = (payload >> (slot * bits)) & ((1 << bits) - 1)
    is_escape = selectors == ESCAPE
    values[offsets[is_escape]] |= words[is_escape] << PAYLOAD_BITS
    return values


def _choose_words(values: np.ndarray, block_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's offset into ``values`` and its selector, greedily packing as many values as fit.

    Each word's offset depends on the previous word, so the scan is vectorised across blocks.
    """
    bit_widths = np.minimum(np.frexp(values)[1], PAYLOAD_BITS).astype(np.uint8)
    block_ends = np.append(np.arange(block_size, len(values), block_size), len(values))
    bit_widths = np.insert(bit_widths, block_ends, _END_OF_BLOCK)
    selectors = _densest_selectors(bit_widths)

    is_word_start = np.zeros(len(bit_widths), bool)
    cursors = np.arange(0, len(bit_widths), block_size + 1)
    while len(cursors := cursors[bit_widths[cursors] != _END_OF_BLOCK]):
        is_word_start[cursors] = True
        cursors = cursors + _COUNT_BY_SELECTOR[selectors[cursors]]
    starts = np.flatnonzero(is_word_start)
    return starts - starts // (block_size + 1), selectors[starts]


def _densest_selectors(bit_widths: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values starting at each position."""
    selectors = np.full(len(bit_widths), _SINGLE_VALUE_SELECTOR, np.uint8)
    max_widths = bit_widths
    for selector in range(_SINGLE_VALUE_SELECTOR - 1, ESCAPE, -1):
        extra_count = COUNTS[selector] - COUNTS[selector + 1]
        max_widths = np.maximum(max_widths[:-extra_count], max_widths[extra_count:])
        selectors[: len(max_widths)] -= max_widths <= BITS[selector]
    return selectors
