"""Vectorised line splitting and per-line feature extraction for a batch of texts.

No feature depends on a specific word or language, so a model trained on one language transfers to others.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clinicmart.llm.tiling import window_hashes
from clinicmart.llm.words import mixed
from clinicmart.llm.workers import bytes_and_offsets

FEATURES = (
    "constant",
    "capitals",
    "digits",
    "symbols",
    "sentence_marks",
    "commas",
    "length",
    "word_length",
    "short_words",
    "repeated_words",
    "repeated_triples",
    "repeats_a_line",
    "starts_with_capital",
    "ends_a_sentence",
)

_OTHER, _CAPITAL, _DIGIT, _SYMBOL, _SENTENCE_MARK, _COMMA, _CONTINUATION = range(7)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = _CAPITAL
_BYTE_CLASSES[list(string.digits.encode())] = _DIGIT
_BYTE_CLASSES[list(string.punctuation.encode())] = _SYMBOL
_BYTE_CLASSES[list(b".!?")] = _SENTENCE_MARK
_BYTE_CLASSES[list(b",;")] = _COMMA
_BYTE_CLASSES[0x80:0xC0] = _CONTINUATION

_SHORT_WORD_BYTES = 3
_LINE_BITS = 16


class Lines:
    """The trimmed, non-blank lines of a batch of UTF-8 texts, split on line feeds.

    For each line, ``owners`` holds the index of its text and ``numbers`` its zero-based line number in that
    text, counting blank lines too.
    """

    def __init__(self, texts: pa.Array):
        lines_by_text = pc.split_pattern(
            texts.cast(pa.large_binary()).view(pa.large_string()), "\n"
        )
        trimmed = pc.ascii_trim_whitespace(lines_by_text.flatten())
        line_offsets = lines_by_text.offsets.to_numpy()
        nonblank_indices = np.flatnonzero(pc.binary_length(trimmed).to_numpy())
        self.owners = np.searchsorted(line_offsets, nonblank_indices, "right") - 1
        self.numbers = (nonblank_indices - line_offsets[self.owners]).astype(np.int32)
        self._lines = trimmed.take(nonblank_indices)

        line_ids = self._lines.dictionary_encode().indices.to_numpy()
        self._repeats = np.ones(len(nonblank_indices), bool)
        self._repeats[
            np.unique(
                self.owners * len(nonblank_indices) + line_ids, return_index=True
            )[1]
        ] = False

    def described(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ``FEATURES`` matrix and character counts per block of lines. Always yields at least one block."""
        for start in range(0, max(len(self._lines), 1), 2**_LINE_BITS):
            block = slice(start, start + 2**_LINE_BITS)
            yield _extract_features(self._lines[block], self._repeats[block])


def _extract_features(
    lines: pa.Array, is_duplicate: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    content, offsets = bytes_and_offsets(lines.view(pa.large_binary()))
    byte_classes = _BYTE_CLASSES[content]
    char_counts = np.maximum(
        np.diff(offsets) - _sums(byte_classes == _CONTINUATION, offsets), 1
    )

    words_by_line = pc.ascii_split_whitespace(lines)
    words = words_by_line.flatten().dictionary_encode()
    word_offsets = words_by_line.offsets.to_numpy()
    word_ids = words.indices.to_numpy()
    word_counts = np.diff(word_offsets)
    is_short = pc.binary_length(words.dictionary).to_numpy() <= _SHORT_WORD_BYTES

    features = [
        np.ones(len(lines)),
        *(
            _sums(byte_classes == kind, offsets) / char_counts
            for kind in (_CAPITAL, _DIGIT, _SYMBOL, _SENTENCE_MARK, _COMMA)
        ),
        np.log(char_counts),
        np.log(char_counts / word_counts),
        _sums(is_short[word_ids], word_offsets) / word_counts,
        *(
            _count_repeated_ngrams(word_ids, word_offsets, n) / word_counts
            for n in (1, 3)
        ),
        is_duplicate,
        byte_classes[offsets[:-1]] == _CAPITAL,
        byte_classes[offsets[1:] - 1] == _SENTENCE_MARK,
    ]
    return np.column_stack(features), char_counts


def _sums(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values between consecutive offsets. Every segment must be non-empty."""
    return np.add.reduceat(mask, offsets[:-1], dtype=np.int32)


def _count_repeated_ngrams(
    word_ids: np.ndarray, word_offsets: np.ndarray, n: int
) -> np.ndarray:
    """Count, per line, the word n-grams that duplicate an earlier one in the same line."""
    line_count = len(word_offsets) - 1
    line_indices = np.repeat(
        np.arange(line_count, dtype=np.uint16), np.diff(word_offsets)
    )
    keys = window_hashes(mixed(word_ids.astype(np.uint64) + 1), n) >> _LINE_BITS
    keys |= line_indices[: len(keys)].astype(np.uint64) << 64 - _LINE_BITS
    keys = keys[line_indices[: len(keys)] == line_indices[n - 1 :]]
    keys.sort()
    return np.bincount(
        (keys[1:][keys[1:] == keys[:-1]] >> 64 - _LINE_BITS).view(np.int64),
        minlength=line_count,
    )
