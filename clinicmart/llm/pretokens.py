"""Tokenisation with a pre-token cache, so each worker encodes a word once instead of at every occurrence.

A byte-level BPE tokenizer first splits a text into pre-tokens (words with their leading space, numbers,
runs of punctuation or whitespace) and never merges across them. This module splits texts into pieces only
where two adjacent bytes guarantee such a boundary, so a piece may contain several pre-tokens. Every piece is
encoded by the ``tokenizers`` library, so the token ids match those of the whole text. Single-word pieces
skip pre-tokenisation and are passed directly to the library's model, at a third of the cost.
"""

import json
import os
import re
import string
from array import array
from codecs import charmap_decode
from functools import lru_cache
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from clinicmart.llm.workers import as_list, binary_array, bytes_and_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4

TokenizerPath = str | PathLike | None
"""Path to a ``tokenizers`` JSON file on the driver; None selects ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""

_CACHE_GENERATION_SIZE = 300_000
_MAX_CACHED_PIECE_LENGTH = 64
_PIECES_PER_CALL = 256

# UTF-8 lead bytes that can start a non-ASCII whitespace character.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

_CUT_BETWEEN, _CUT_BEFORE = 1, 2

# Latin, Greek and Cyrillic letters, which are classified consistently across all Unicode versions in use.
_ONE_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+")


def _build_boundary_table() -> np.ndarray:
    """Build a lookup table of guaranteed pre-token boundaries, indexed by byte pair as a big-endian integer."""
    letters, digits, punctuation = (
        list(chars.encode())
        for chars in (string.ascii_letters, string.digits, string.punctuation)
    )
    whitespace = list(string.whitespace.encode())
    visible = letters + digits + punctuation
    non_whitespace = visible + [
        lead for lead in range(0xC2, 0xF5) if lead not in _WHITESPACE_LEAD_BYTES
    ]
    # Never split after a space (it prefixes the next pre-token) or after an apostrophe that may start a contraction.
    boundary_pairs = [
        (visible, whitespace),
        (letters, digits + punctuation),
        (digits, letters + punctuation),
        ([byte for byte in punctuation if byte != ord("'")], letters + digits),
        ([byte for byte in whitespace if byte != ord(" ")], non_whitespace),
    ]
    table = np.zeros((256, 256), np.uint8)
    for left, right in boundary_pairs:
        table[np.ix_(left, right)] |= _CUT_BETWEEN
    table[np.ix_(whitespace, non_whitespace)] |= _CUT_BEFORE
    return table.ravel()


def _build_byte_symbols() -> str:
    """Build the byte-to-Unicode map: visible Latin-1 bytes map to themselves, the rest to U+0100 onwards."""
    substitutes = map(chr, range(256, 512))
    latin1_chars = map(chr, range(256))
    return "".join(
        symbol if symbol.isprintable() and symbol != " " else next(substitutes)
        for symbol in latin1_chars
    )


_BOUNDARY_TABLE = _build_boundary_table()
_BYTE_SYMBOLS = _build_byte_symbols()


def broadcast_tokenizer(spark: SparkSession, path: TokenizerPath) -> Broadcast:
    """Broadcast the tokenizer definition to the executors. Its size is independent of the data."""
    path = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))


class PieceEncoder:
    """Splits texts into pieces and encodes them using a bounded cache.

    No tokens are added, and truncation and padding are disabled. Special tokens in a text map to their ids.
    If the tokenizer is not plain byte-level BPE, each text is a single piece, which is exact but slower.
    """

    def __init__(self, definition: str, cache_generation: int = _CACHE_GENERATION_SIZE):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._may_cut = _is_plain_byte_level(config)
        self._special_strings = [
            token["content"].encode() for token in config["added_tokens"]
        ]
        has_wordlike_special = any(
            _ONE_WORD.fullmatch(token["content"] + "a")
            for token in config["added_tokens"]
        )
        self._words_are_pre_tokens = self._may_cut and not has_wordlike_special
        self._generation = cache_generation
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened pieces of all texts and the offsets of each text, including the end offset."""
        content, offsets = bytes_and_offsets(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        if self._may_cut and len(content) > 1:
            flags = _BOUNDARY_TABLE.take(
                content[:-1].astype(np.uint16) << 8 | content[1:]
            )
            is_boundary[1:-1] = flags & _CUT_BETWEEN
            is_boundary[:-2] |= flags >= _CUT_BEFORE
            # The lookahead after whitespace must not extend into the next text or a special token.
            is_boundary[offsets - 1] = False
            for special in self._special_strings:
                for match in re.finditer(
                    re.escape(special[:1]) + b"(?=" + re.escape(special[1:]) + b")",
                    content.data,
                ):
                    is_boundary[
                        max(match.start() - 1, 0) : match.start() + len(special)
                    ] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return binary_array(content, boundaries), np.searchsorted(boundaries, offsets)

    def encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets of each piece, including the end offset."""
        dict_encoded = pieces.dictionary_encode()
        packed_ids = pa.array(
            self._look_up(as_list(dict_encoded.dictionary)), pa.large_binary()
        )
        content, offsets = bytes_and_offsets(packed_ids.take(dict_encoded.indices))
        return content.view(np.uint32), offsets // ID_BYTES

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets of each text, including the end offset."""
        pieces, piece_offsets = self.split(texts)
        ids, id_offsets = self.encode_pieces(pieces)
        return ids, id_offsets[piece_offsets]

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        """Return packed token ids for distinct pieces. Cache entries unused for a full generation are evicted."""
        if len(self._recent) >= self._generation:
            self._recent, self._older = {}, self._recent
        packed_ids = list(map(self._recent.get, pieces))
        misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        encoded = self._encode(
            [pieces[index] for index in misses if pieces[index] not in self._older]
        )
        for index in misses:
            piece = pieces[index]
            packed_ids[index] = (
                encoded[piece] if piece in encoded else self._older.pop(piece)
            )
            if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
                self._recent[piece] = packed_ids[index]
        return packed_ids

    def _encode(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        encoded = {}
        fallback_pieces = []
        tokenize = self._tokenizer.model.tokenize
        for piece in pieces:
            if self._words_are_pre_tokens and _ONE_WORD.fullmatch(
                piece.decode(errors="replace")
            ):
                tokens = tokenize(charmap_decode(piece, "strict", _BYTE_SYMBOLS)[0])
                encoded[piece] = array("I", [token.id for token in tokens]).tobytes()
            else:
                fallback_pieces.append(piece)
        return encoded | self._split_and_encode(fallback_pieces)

    def _split_and_encode(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        encoded = {}
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = pieces[start : start + _PIECES_PER_CALL]
            texts = [piece.decode(errors="replace") for piece in batch]
            results = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            encoded.update(
                zip(batch, (array("I", result.ids).tobytes() for result in results))
            )
        return encoded


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> PieceEncoder:
    """Return the per-process encoder, whose cache is reused across tasks."""
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PieceEncoder(definition)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )
