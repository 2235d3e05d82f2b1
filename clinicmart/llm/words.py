"""Convert texts to word hashes, for comparisons that ignore case, punctuation and Unicode compatibility forms.

Words are split and hashed with vectorised operations on code points, which avoids a Python object per word.
"""

import re
import sys
import unicodedata
from functools import cache

import numpy as np

from clinicmart.llm.tiling import RunningHash

# Kana and Han are written without spaces, so each character is treated as a word.
_UNSPACED_SCRIPT_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_LETTER = rf"[^\W{_UNSPACED_SCRIPT_RANGES}]"
_SEPARATES, _JOINS, _STANDS_ALONE = 0, 1, 2

# Hash long texts in chunks that end on word boundaries, to bound the size of intermediate arrays.
_CHUNK_PATTERN = re.compile(rf"(?s).{{1,50000}}{_LETTER}*")


def word_tokens(text: bytes) -> np.ndarray:
    """Return an unsigned 64-bit hash for each normalised word in a UTF-8 text."""
    normalised = unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()
    return np.concatenate(
        [_hash_words(chunk) for chunk in _CHUNK_PATTERN.findall(normalised) or [""]]
    )


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _hash_words(chunk: str) -> np.ndarray:
    code_points = np.frombuffer(f" {chunk} ".encode("utf-32-le"), "<u4")
    char_classes = _character_classes().take(code_points)
    boundaries = (char_classes[:-1] & char_classes[1:] != _JOINS).nonzero()[0] + 1
    word_indices = (char_classes[boundaries] != _SEPARATES).nonzero()[0]
    hashes = RunningHash(code_points).of(
        boundaries[word_indices], boundaries[word_indices + 1]
    )
    # Word sequences are also hashed as sums. Without mixing, moving letters between words could cause a collision.
    return (hashes ^ hashes >> 32) * np.uint64(0xD6E8FEB86659FD93)


@cache
def _character_classes() -> np.ndarray:
    """Build a lookup table that classifies each code point as a separator, word character or standalone word."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    char_classes = np.full(len(all_chars), _SEPARATES, np.uint8)
    for pattern, char_class in (
        (_LETTER, _JOINS),
        (f"[{_UNSPACED_SCRIPT_RANGES}]", _STANDS_ALONE),
    ):
        for match in re.finditer(f"{pattern}+", all_chars):
            char_classes[match.start() : match.end()] = char_class
    return char_classes
