"""The ``.s8b`` token id file format, which gives a training loop random access without Spark.

A file is a sequence of little-endian 64-bit words, in five sections:

1. The concatenated token ids of all documents, packed with Simple-8b in blocks of a fixed number of ids.
2. The word offset of each block, followed by the end offset.
3. The token count of each document, packed.
4. The document ids, delta-encoded modulo 2**64, followed by their null flags (1 if null, else 0), packed.
5. A footer: the word counts of sections 2, 3 and 4, the block size, and ``MAGIC``.
"""

import numpy as np
import pyarrow as pa

from clinicmart.llm.simple8b import pack, unpack

MAGIC = int.from_bytes(b"S8BIDS01", "little")
BLOCK_SIZE = 1024

_WORD = np.dtype("<u8")
_FOOTER_WORDS = 5


class TokenFileWriter:
    """Streams documents into one file, buffering only document ids, lengths and less than one block of tokens."""

    def __init__(self, stream: pa.NativeFile, block_size: int = BLOCK_SIZE):
        self.n_documents = 0
        self.n_tokens = 0
        self._stream = stream
        self._block_size = block_size
        self._unpacked = np.empty(0, np.uint32)
        self._words_written = 0
        self._block_offsets: list[np.ndarray] = []
        self._lengths = [np.empty(0, np.uint64)]
        self._doc_ids = [pa.array([], pa.int64())]

    def add(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their token counts and concatenated token ids."""
        self.n_documents += len(doc_ids)
        self.n_tokens += len(token_ids)
        # Copy the array, since a slice would keep its entire source batch in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(lengths.astype(np.uint64))
        pending = np.concatenate([self._unpacked, token_ids])
        full_blocks, self._unpacked = np.split(
            pending, [len(pending) - len(pending) % self._block_size]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        """Write the last block, the indexes and the footer."""
        self._write_blocks(self._unpacked)
        doc_ids = pa.concat_arrays(self._doc_ids)
        deltas = np.diff(doc_ids.fill_null(0).to_numpy(), prepend=0).view(np.uint64)
        null_flags = doc_ids.is_null().to_numpy(zero_copy_only=False).astype(np.uint64)
        sections = [
            np.concatenate([*self._block_offsets, [self._words_written]]),
            pack(np.concatenate(self._lengths))[0],
            pack(np.concatenate([deltas, null_flags]))[0],
        ]
        for words in (*sections, [*map(len, sections), self._block_size, MAGIC]):
            self._stream.write(np.asarray(words, _WORD).tobytes())

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        words, offsets = pack(token_ids, self._block_size)
        self._block_offsets.append(offsets + self._words_written)
        self._words_written += len(words)
        self._stream.write(np.asarray(words, _WORD).tobytes())


class TokenFile:
    """Random-access reader for one file. Document ``doc_ids[i]`` spans tokens ``starts[i]`` to ``starts[i + 1]``."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        footer_start = stream.size() // _WORD.itemsize - _FOOTER_WORDS
        footer = (
            self._words(footer_start, _FOOTER_WORDS).tolist()
            if footer_start >= 0
            else [None]
        )
        if footer[-1] != MAGIC:
            raise ValueError("This is not a complete token file")
        *sizes, self._block_size, _ = footer
        offsets, lengths, doc_id_words = np.split(
            self._words(footer_start - sum(sizes), sum(sizes)), np.cumsum(sizes[:-1])
        )
        deltas, null_flags = np.split(unpack(doc_id_words), 2)
        self._block_offsets = offsets.astype(np.int64)
        self.doc_ids = pa.array(np.cumsum(deltas).view(np.int64), mask=null_flags > 0)
        self.starts = np.append(0, np.cumsum(unpack(lengths).astype(np.int64)))

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``, reading only the blocks that contain them."""
        if not 0 <= start <= end <= self.starts[-1]:
            raise IndexError(f"The file has no ids from {start} to {end}")
        start_block, offset_in_block = divmod(start, self._block_size)
        start_word, end_word = self._block_offsets[
            [start_block, -(-end // self._block_size)]
        ]
        return unpack(self._words(start_word, end_word - start_word))[offset_in_block:][
            : end - start
        ].astype("<u4")

    def _words(self, offset: int, count: int) -> np.ndarray:
        return np.frombuffer(
            self._stream.read_at(count * _WORD.itemsize, offset * _WORD.itemsize), _WORD
        )
