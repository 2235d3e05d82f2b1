"""Vectorised extraction and hashing of word n-grams, in passages of bounded size.

Texts are lowercased (ASCII only), split into segments at punctuation and line breaks, then split into words at
spaces and tabs. N-grams never cross a segment boundary.
"""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from clinicmart.llm.words import mixed
from clinicmart.llm.workers import as_list, binary_array, bytes_and_offsets, runs

PASSAGE_BYTES = 1024 * 1024

_PIECE_ENDS, _SPACES = b".,;:!?\n\v\f\r", b" \t"
_SEPARATOR = re.compile(b"[" + re.escape(_PIECE_ENDS + _SPACES) + b"]")
_IN_WORD, _SPACE, _PIECE_END = range(3)
_BYTE_CLASSES = np.full(256, _IN_WORD, np.uint8)
_BYTE_CLASSES[list(_SPACES)] = _SPACE
_BYTE_CLASSES[list(_PIECE_ENDS)] = _PIECE_END


class Passage:
    """The words of a batch of texts, or of a chunk of one text, each tagged with its text's group.

    ``content`` must end in a separator. Its first ``overlap`` words repeat the end of the previous passage, so
    n-grams that end within them have already been counted.
    """

    def __init__(
        self,
        content: np.ndarray,
        text_ends: np.ndarray,
        groups: pa.DictionaryArray,
        overlap: int,
    ):
        byte_classes = _BYTE_CLASSES[content]
        in_word = byte_classes == _IN_WORD
        self.word_starts, word_ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        )
        words = binary_array(
            content[in_word], np.append(0, np.cumsum(word_ends - self.word_starts))
        )
        self._words = words.dictionary_encode()
        self._group_names = groups.dictionary
        self._known = overlap
        self._groups = self._for_each_word(
            groups.indices.to_numpy(), np.searchsorted(self.word_starts, text_ends)
        )

        segment_ends = np.searchsorted(
            self.word_starts,
            np.append(np.flatnonzero(byte_classes == _PIECE_END), len(content)),
        )
        self._words_left = (
            self._for_each_word(segment_ends, segment_ends) - np.arange(len(words))
        ).astype(np.int32)

    def ngrams(
        self,
        max_words: int,
        hash_filter: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n from 1 to ``max_words``, yield each n-gram's start index and a hash of its group and words.

        N-grams rejected by ``hash_filter`` are pruned, along with longer n-grams that have them as a prefix.
        """
        word_hashes = _hashes(self._words.dictionary)[self._words.indices.to_numpy()]
        starts = np.arange(len(word_hashes), dtype=np.int32)
        hashes = _hashes(self._group_names)[self._groups]
        for n in range(1, max_words + 1):
            fits_segment = self._words_left[starts] >= n
            starts = starts[fits_segment]
            hashes = mixed(hashes[fits_segment] + word_hashes[starts + (n - 1)])
            if hash_filter:
                keep_mask = hash_filter(hashes)
                starts = starts[keep_mask]
                hashes = hashes[keep_mask]
            first_new = np.searchsorted(starts, self._known - n + 1)
            yield starts[first_new:], hashes[first_new:]

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the equivalent of ``ngrams`` for n = 0: one empty n-gram per word, used to count words."""
        starts = np.arange(self._known, len(self.word_starts))
        return starts, _hashes(self._group_names)[self._groups[starts]]

    def tally(self, starts: np.ndarray, n: int, keys: np.ndarray) -> list[pa.Array]:
        """Return the key, group, space-joined phrase and count of each distinct n-gram, compared by exact words."""
        word_ids = self._words.indices.to_numpy()
        word_columns = {
            str(position): word_ids[starts + position] for position in range(n)
        }
        columns = {"key": keys, "group": self._groups[starts], **word_columns}
        count_table = (
            pa.table(columns)
            .group_by(list(columns), use_threads=False)
            .aggregate([([], "count_all")])
        )
        keys, groups, *encoded_words, counts = (
            count_table[name].combine_chunks() for name in [*columns, "count_all"]
        )
        decoded_words = [
            self._words.dictionary.take(ids).cast(pa.binary()) for ids in encoded_words
        ]
        phrases = (
            pc.binary_join_element_wise(*decoded_words, b" ")
            if decoded_words
            else pa.repeat(b"", len(counts))
        )
        return [keys, self._group_names.take(groups), phrases, counts]

    @staticmethod
    def _for_each_word(values: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        return np.repeat(values, np.diff(word_ends, prepend=0))


def split_passages(
    texts: pa.Array, groups: pa.Array, max_words: int, target_bytes: int = PASSAGE_BYTES
) -> Iterator[Passage]:
    """Split UTF-8 texts into passages of about ``target_bytes`` that together emit every n-gram exactly once."""
    content, offsets = bytes_and_offsets(texts)
    for batch_start, batch_end in runs(offsets, target_bytes):
        batch_offsets = offsets[batch_start : batch_end + 1]
        lowercased = b"".join(
            content[start:end].tobytes().lower() + b"."
            for start, end in zip(batch_offsets, batch_offsets[1:])
        )
        text_ends = np.cumsum(np.diff(batch_offsets) + 1)
        batch_groups = groups[batch_start:batch_end].dictionary_encode()
        start = end = overlap = 0
        while end < len(lowercased):
            end = (
                len(lowercased)
                if len(lowercased) - end < 2 * target_bytes
                else _SEPARATOR.search(lowercased, end + target_bytes).end()
            )
            passage = Passage(
                np.frombuffer(lowercased, np.uint8)[start:end],
                text_ends - start,
                batch_groups,
                overlap,
            )
            yield passage
            overlap = min(len(passage.word_starts), max_words - 1)
            start = start + passage.word_starts[-overlap] if overlap else end


def _hashes(values: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, as_list(values)), np.uint64, len(values))
