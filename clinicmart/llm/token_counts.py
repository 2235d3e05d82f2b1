"""Exact token counts from a two-tier map-side lookup, in a single pass with no shuffle.

The first tier is a fixed-size broadcast hash table holding the token counts of frequent pre-tokens,
which resolves a whole slice of texts with a few vectorised operations. Misses fall back to the second tier,
the worker-local cache, and then to the tokenizer.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from clinicmart.llm.piece_tables import FrequentPieces, LengthTable
from clinicmart.llm.pretokens import (
    PieceEncoder,
    TokenizerPath,
    broadcast_tokenizer,
    worker_encoder,
)
from clinicmart.llm.workers import map_slices, ship_library, slices, text_bytes


def count_tokens(
    docs: DataFrame,
    *,
    tokenizer: TokenizerPath = None,
    table_bits: int = 18,
    sample_docs: int = 5_000,
) -> DataFrame:
    """Add ``n_tokens``, the token count of each ``text``, excluding added special tokens.

    The broadcast table has ``2 ** table_bits`` slots of 17 bytes and is populated from the first ``sample_docs``
    documents. It is only a cache: both settings affect speed, never the counts. Null or empty texts have 0 tokens,
    long texts are not truncated, duplicate rows are each counted, and empty input gives empty output. An existing
    ``n_tokens`` column is replaced.
    """
    spark = docs.sparkSession
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer)
    sample = docs.select(text_bytes().alias("text")).coalesce(1).limit(sample_docs)
    table_bc = spark.sparkContext.broadcast(
        _build_length_table(sample, tokenizer_bc, table_bits)
    )

    def count_slice_tokens(texts: pa.Array) -> np.ndarray:
        return _count(texts, table_bc.value, worker_encoder(tokenizer_bc.value))

    return docs.withColumn("n_tokens", map_slices(spark, count_slice_tokens, "bigint"))


def _count(texts: pa.Array, table: LengthTable, encoder: PieceEncoder) -> np.ndarray:
    pieces, piece_offsets = encoder.split(texts)
    lengths = table.look_up(pieces).astype(np.int64)
    misses = np.flatnonzero(lengths == 0)
    lengths[misses] = np.diff(encoder.encode_pieces(pieces.take(misses))[1])
    return np.diff(np.append(0, np.cumsum(lengths))[piece_offsets])


def _build_length_table(
    sample: DataFrame, tokenizer_bc: Broadcast, bits: int
) -> LengthTable:
    """Build a token count table from the frequent pieces of a single-partition sample, at most one per slot."""

    def compute_piece_lengths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_bc.value)
        frequent_pieces = FrequentPieces(bits)
        for texts in (chunk for batch in batches for chunk in slices(batch["text"])):
            frequent_pieces.add(encoder.split(texts)[0])
        pieces = frequent_pieces.leaders()
        _, id_offsets = encoder.encode_pieces(pieces)
        yield pa.record_batch(
            {"piece": pieces.cast(pa.binary()), "n_tokens": np.diff(id_offsets)}
        )

    ship_library(sample.sparkSession)
    piece_lengths = sample.mapInArrow(
        compute_piece_lengths, "piece binary, n_tokens bigint"
    ).toArrow()
    return LengthTable(
        piece_lengths["piece"].combine_chunks(),
        piece_lengths["n_tokens"].to_numpy(),
        bits,
    )
