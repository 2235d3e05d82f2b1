"""Rule-based text quality filtering, with cutoffs learned from labels under a false rejection rate limit.

Two base rules always apply: a text needs at least 50 words, and at most half of them may be in repeated
trigrams. ``risk_control`` selects cutoffs for the other rules per stratum, so that a low-resource language
is not filtered with cutoffs calibrated for a high-resource one.
"""

import io
import re
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    isnotnull,
    lit,
    pmod,
    size,
    try_element_at,
    when,
)
from xxhash import xxh3_64_intdigest

from clinicmart.functions.columns import quoted
from clinicmart.llm.risk_control import RatioRule, select_cutoffs
from clinicmart.llm.rows import document_key, without
from clinicmart.llm.tiling import window_hashes
from clinicmart.llm.workers import map_texts, small_batches
from clinicmart.operators.joins import skew_join
from clinicmart.sources.scratch import snapshot
from clinicmart.sources.sizing import materialise_for_join

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

RULES = (
    RatioRule("symbols", "n_symbols", "n_words", (2, 1, 0.5, 0.25, 0.1, 0.05)),
    RatioRule(
        "repeated_lines", "n_dup_lines", "n_lines", (0.9, 0.7, 0.5, 0.4, 0.3, 0.2)
    ),
    RatioRule("repeated_words", "n_repeat_words", "n_words", (0.45, 0.4, 0.3, 0.2)),
    RatioRule("long_words", "word_chars", "n_words", (20, 15, 12, 10, 8)),
    RatioRule("capitals", "n_capitals", "word_chars", (0.8, 0.6, 0.4, 0.2)),
    RatioRule("non_letters", "n_non_letters", "word_chars", (0.8, 0.6, 0.4, 0.3, 0.2)),
)

_WHITESPACE_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(
    range(0x80, 0xC0)
)
_UPPERCASE = string.ascii_uppercase.encode()
_NON_LETTERS = (string.digits + string.punctuation).encode()

_CHUNK_PATTERN = re.compile(rb"(?s).{1,250000}\S*")
_TRIGRAMS_PER_BATCH = 100_000


class QualitySignals(NamedTuple):
    """Per-text counts used by the rules. Words are split on ASCII whitespace, and lines on line feeds."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_capitals: int
    n_non_letters: int


def text_signals(text: bytes) -> QualitySignals:
    """Compute quality signals for a UTF-8 text.

    Blank lines are ignored, and a line is a duplicate if it equals an earlier one. Words and lines are
    stored as 64-bit hashes, which keeps memory use to a small multiple of the text size.
    """
    word_hashes = _hashes(
        word for chunk in _CHUNK_PATTERN.finditer(text) for word in chunk[0].split()
    )
    line_hashes = np.sort(
        _hashes(
            line.removesuffix(b"\n") for line in io.BytesIO(text) if not line.isspace()
        )
    )
    lead_bytes = text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES)

    def count_chars(characters: bytes) -> int:
        return len(lead_bytes) - len(lead_bytes.translate(None, characters))

    return QualitySignals(
        n_words=len(word_hashes),
        word_chars=len(lead_bytes),
        n_symbols=count_chars(SYMBOLS),
        n_dup_lines=int(np.count_nonzero(line_hashes[1:] == line_hashes[:-1])),
        n_repeat_words=_count_words_in_repeated_trigrams(word_hashes),
        n_lines=len(line_hashes),
        n_capitals=count_chars(_UPPERCASE),
        n_non_letters=count_chars(_NON_LETTERS),
    )


def _hashes(parts: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, parts), np.uint64)


def _count_words_in_repeated_trigrams(word_hashes: np.ndarray) -> int:
    """Count the words covered by any repeated trigram, including its first occurrence."""
    trigrams = window_hashes(word_hashes, 3)
    trigrams.sort()
    duplicates = trigrams[1:][trigrams[1:] == trigrams[:-1]]
    covered = np.zeros(len(word_hashes), bool)
    for offset in range(
        0, len(trigrams) if len(duplicates) else 0, _TRIGRAMS_PER_BATCH
    ):
        batch = window_hashes(word_hashes[offset : offset + _TRIGRAMS_PER_BATCH + 2], 3)
        starts = offset + np.flatnonzero(
            duplicates.take(np.searchsorted(duplicates, batch), mode="clip") == batch
        )
        covered[starts[:, None] + np.arange(3)] = True
    return int(np.count_nonzero(covered))


@dataclass(frozen=True)
class QualityAssessment:
    """Result of ``assess_quality``. See ``select_cutoffs`` for the schema of ``cutoffs``."""

    cutoffs: DataFrame
    _docs: DataFrame
    _stratum: str
    _judged: DataFrame

    def verdicts(self) -> DataFrame:
        """Return ``doc_id``, ``QualitySignals``, ``base_failed``, other ``failed_rules`` and ``kept`` per document."""
        return self._judged.select(
            "key.doc_id", *QualitySignals._fields, "base_failed", "failed_rules", "kept"
        )

    def kept_documents(self) -> DataFrame:
        """Return the input rows that pass every rule, unchanged."""
        return without(
            self._docs, document_key(self._stratum), self._judged.filter(~col("kept"))
        )


def assess_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    stratum: str = "lang",
    rules: Sequence[RatioRule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    holdout_percent: int = 70,
) -> QualityAssessment:
    """Evaluate each ``text`` against cutoffs learned from all ``labels`` (``doc_id``, and ``quality`` 1 or 0).

    With the given confidence, the learned rules reject at most ``max_false_rejection`` of the good texts that
    pass the base rules, in every stratum. This is an upper bound, not a target: a rule is tightened only while
    it rejects more bad examples than good ones. A stratum with too few labels uses only the base rules.

    A null text has no words and fails, null is a valid stratum, and a score equal to a cutoff passes. Null
    labels are ignored. Duplicate texts count as one example, which is good if any of them is labelled good.
    Long texts are not truncated, duplicate rows each get a verdict, and empty input gives empty output. Other
    columns are preserved regardless of their names.
    """
    schema = ", ".join(f"{name} bigint" for name in QualitySignals._fields)
    signals_col = map_texts(docs.sparkSession, text_signals, schema).alias("signals")
    rows = docs.select(
        document_key(stratum).alias("key"),
        quoted(stratum).alias("stratum"),
        signals_col,
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    with small_batches(docs.sparkSession):
        signals = snapshot(rows.select("key", "stratum", "signals.*"))
    signals = signals.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )

    examples = _prepare_examples(signals, labels, holdout_percent)
    cutoffs = materialise_for_join(
        select_cutoffs(examples, rules, max_false_rejection, confidence)
    )

    failures = (
        when(rule.score() > try_element_at("cutoffs", lit(rule.name)), rule.name)
        for rule in rules
    )
    evaluated = (
        skew_join(signals, cutoffs, ["stratum"], "left", null_safe=True)
        .withColumn(
            "failed_rules", array_compact(array(*failures).cast("array<string>"))
        )
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )
    return QualityAssessment(cutoffs, docs, stratum, evaluated)


def _prepare_examples(
    signals: DataFrame, labels: DataFrame, holdout_percent: int
) -> DataFrame:
    """Deduplicate labelled texts that pass the base rules and split them into tuning and holdout sets by hash."""
    candidates = signals.filter(~col("base_failed")).select(
        "key.*", "stratum", *QualitySignals._fields
    )
    doc_id = col("doc_id").cast(candidates.schema["doc_id"].dataType).alias("doc_id")
    doc_labels = (
        labels.filter(isnotnull("quality"))
        .groupBy(doc_id)
        .agg(F.max(col("quality") > 0).alias("good"))
    )
    by_text = skew_join(candidates, doc_labels, ["doc_id"]).groupBy(
        "digest", "stratum", *QualitySignals._fields
    )
    is_holdout = pmod("digest", lit(100)) < holdout_percent
    return by_text.agg(F.max("good").alias("good")).withColumn("held_out", is_holdout)
