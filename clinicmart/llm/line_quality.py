"""Score document quality line by line with a conditional random field (CRF) trained on labelled documents.

Each line is classified as good or bad from its own features and its neighbours' features and labels. A
document's score is the expected fraction of its characters in good lines. Scoring is a single pass over the
texts and needs no shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    isnotnull,
    length,
    lit,
    regexp_count,
    when,
    xxhash64,
)

from clinicmart.llm.chain_crf import ChainCrf, fit_chain, compute_length_weights
from clinicmart.llm.line_features import FEATURES, Lines
from clinicmart.llm.rows import pack_row, unpack_row
from clinicmart.llm.workers import binary_array, bytes_and_offsets, map_slices
from clinicmart.operators.ranking import top_n_per_key

# Each training line is serialised as float32 values: its features followed by its length.
_LINE_BYTES = (len(FEATURES) + 1) * np.dtype(np.float32).itemsize
_MIN_EXAMPLES_IN_BUDGET = 20
_SCORE_DECIMALS = 9


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 10_000,
    max_lines: int = 150_000,
    penalty: float = 1e-4,
) -> ChainCrf:
    """Train the CRF on document ``text``, using the ``quality`` (1 or 0) in ``labels`` joined on ``doc_id``.

    Training uses a hash-based sample of at most ``max_examples`` full texts and ``max_lines`` lines. Texts that
    would take more than a twentieth of the line budget are excluded, as are null ids, labels and texts, and blank
    texts. Duplicate ids become one example, positive if any label is, and duplicate texts become one example
    with the mean of their labels. With no examples, the model gives every line a probability of 0.5.
    """
    examples = _sample_training_examples(
        docs, labels, max_examples, max_lines
    ).toArrow()
    if not examples.num_rows:
        return ChainCrf(np.zeros((len(FEATURES), 3)), 0.0)
    content, offsets = bytes_and_offsets(examples["lines"].combine_chunks())
    line_matrix = content.view(np.float32).reshape(-1, len(FEATURES) + 1).astype(float)
    doc_indices = np.repeat(
        np.arange(examples.num_rows), np.diff(offsets) // _LINE_BYTES
    )
    return fit_chain(
        line_matrix[:, :-1],
        line_matrix[:, -1],
        doc_indices,
        examples["good"].to_numpy(),
        penalty,
    )


def score_lines(docs: DataFrame, model: ChainCrf) -> DataFrame:
    """Add ``score`` (0 to 1), ``n_lines`` and ``bad_lines`` (line numbers) for each document's full ``text``.

    The score depends only on the text. Line numbers are zero-based, and a line is bad if P(good) is below 0.5.
    Blank lines keep their line numbers but are neither scored nor counted, so null, empty or blank texts
    score 0. Long texts are scored in full, in blocks of lines. Duplicate rows are each scored, empty input
    gives empty output, and existing columns with these three names are overwritten.
    """
    score_batch = partial(judge_texts, model=model)
    result_col = map_slices(
        docs.sparkSession,
        score_batch,
        "score double, n_lines bigint, bad_lines array<int>",
    )
    return unpack_row(
        pack_row(docs, judged=result_col).select("row", "judged.*"),
        "score",
        "n_lines",
        "bad_lines",
    )


def judge_texts(texts: pa.Array, model: ChainCrf) -> pa.StructArray:
    """Compute the three ``score_lines`` output columns for a batch of UTF-8 texts."""
    lines = Lines(texts)
    blocks = (
        (features @ model.weights, lengths) for features, lengths in lines.described()
    )
    feature_scores, lengths = map(np.concatenate, zip(*blocks))
    p_good = model.good_lines(feature_scores, lines.owners)
    # Round off floating-point noise, which depends on the other texts in the batch.
    scores = np.bincount(
        lines.owners, p_good * compute_length_weights(lengths, lines.owners), len(texts)
    ).round(_SCORE_DECIMALS)
    bad_line_offsets = np.searchsorted(
        lines.owners[p_good < 0.5], np.arange(len(texts) + 1)
    )
    bad_lines = pa.ListArray.from_arrays(bad_line_offsets, lines.numbers[p_good < 0.5])
    columns = [
        scores.astype(float),
        np.bincount(lines.owners, minlength=len(texts)),
        bad_lines,
    ]
    return pa.StructArray.from_arrays(columns, ["score", "n_lines", "bad_lines"])


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_lines: int
) -> DataFrame:
    """Return the packed line features (``lines``) and label (``good``) of each sampled text."""
    doc_labels_df = (
        labels.filter(isnotnull("quality"))
        .groupBy("doc_id")
        .agg(F.max(col("quality") > 0).alias("good"))
    )
    matched_labels_df = doc_labels_df.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels_df = matched_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts_df = docs.select("doc_id", "text").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    is_short = regexp_count("text", lit("\n")) < max_lines // _MIN_EXAMPLES_IN_BUDGET
    features_df = texts_df.withColumn("text", when(is_short, col("text"))).select(
        "doc_id",
        col("good").cast("double"),
        xxhash64("text").alias("digest"),
        map_slices(docs.sparkSession, _pack_line_features, "binary").alias("lines"),
    )
    deduped_df = (
        top_n_per_key(features_df, ["doc_id"], ["digest"])
        .groupBy("digest", "lines")
        .agg(avg("good").alias("good"))
    )
    cumulative_bytes = F.sum(length("lines")).over(Window.orderBy("digest"))
    cumulative_df = deduped_df.filter(length("lines") > 0).withColumn(
        "bytes_so_far", cumulative_bytes
    )
    return cumulative_df.filter(col("bytes_so_far") <= max_lines * _LINE_BYTES).select(
        "lines", "good"
    )


def _pack_line_features(texts: pa.Array) -> pa.Array:
    lines = Lines(texts)
    packed = np.concatenate(
        [np.column_stack(block) for block in lines.described()], dtype=np.float32
    )
    offsets = np.searchsorted(lines.owners, np.arange(len(texts) + 1)) * _LINE_BYTES
    return binary_array(packed.reshape(-1).view(np.uint8), offsets)
