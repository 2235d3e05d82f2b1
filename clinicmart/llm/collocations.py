"""Collocation mining: find phrases whose words co-occur far more often than their individual frequencies predict.

Most n-grams in a corpus are rare, so grouping by n-gram text would shuffle many times the corpus size. A two-pass
algorithm avoids this. The first pass hash-partitions short fingerprints and merges each partition into a Misra-Gries
summary. The summary has more counters than the partition's mass (total n-gram count) divided by the threshold, which
guarantees that it retains every frequent n-gram. The second pass counts these candidates exactly, by their text.

The candidates are broadcast to the second pass as a bounded-size Bloom filter. False positives are dropped in each
partition using its exact candidate keys. Fingerprint collisions only add work and do not affect the result.
"""

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    sequence,
)

from clinicmart.functions.columns import ColumnOrName, as_column
from clinicmart.llm.hash_filter import broadcast_bloom_filter, may_hold
from clinicmart.llm.misra_gries import MisraGries
from clinicmart.llm.ngrams import Passage, split_passages
from clinicmart.llm.words import mixed
from clinicmart.llm.workers import as_list, binary_array, ship_library, text_bytes
from clinicmart.operators.bloom import BloomFilter
from clinicmart.operators.joins import skew_join
from clinicmart.operators.ranking import top_n_per_key, rank_top_n_per_key
from clinicmart.sources.scratch import Snapshot
from clinicmart.sources.sizing import materialise_for_join

UNDETERMINED_LANG = "und"

# Using twice the required counters keeps the error below half the threshold, which limits false positives.
_CAPACITY_FACTOR = 2
_COUNTERS_PER_PARTITION = 2_000_000
_NGRAMS_PER_TALLY = 3_000_000
_PHRASES_PER_TASK = 200_000

_SCORE_COLUMNS = ("a", "l", "r", "n", "score")
_PHRASE_COLUMNS = ["key", "lang", "phrase", "n_words"]
_COUNT_FIELDS = "key: bigint, lang: binary, phrase: binary, n_words: int, count: bigint"
_TALLY_SCHEMA = "partition int, mass bigint, once binary, repeated binary"
_REPEATED_DTYPE = np.dtype([("fingerprint", "<u4"), ("count", "<u4")])

_Batches = Iterator[pa.RecordBatch]


def frequent_ngrams(
    docs: DataFrame,
    *,
    min_count: int = 100,
    max_words: int = 5,
    lang: ColumnOrName = "lang",
) -> DataFrame:
    """Return each ``phrase`` of 1 to ``max_words`` words that occurs at least ``min_count`` times in a ``lang``.

    Each row includes the phrase's ``n_words`` and ``count``. Text is tokenised and split as in ``ngrams``, and
    overlapping occurrences are all counted. A null language becomes ``und``, null or empty text has no words, and
    very long text is counted in full, one passage at a time. Rows are not deduplicated, empty input returns no
    rows, and other columns are ignored.
    """
    return _count(docs, lang, min_count, max_words).rows.filter(col("n_words") > 0)


def mine_collocations(
    docs: DataFrame,
    *,
    min_count: int = 100,
    max_words: int = 5,
    nested_percent: int = 100,
    top: int = 2000,
    lang: ColumnOrName = "lang",
) -> DataFrame:
    """Return the ``top`` multi-word phrases from ``frequent_ngrams`` for each ``lang``, with their ``rank``.

    A phrase that occurs ``a`` times in ``n`` words is split into two parts that occur ``l`` and ``r`` times. Its
    ``score`` is the exact floor of 1000 * a * n / (l * r) for the lowest-scoring split (the earliest on a tie).
    A phrase is dropped if it is nested in a longer frequent phrase with at least ``nested_percent`` percent of its
    count. Score ties are broken by count descending, then phrase ascending. Edge cases are handled as in
    ``frequent_ngrams``.
    """
    counts_snapshot = _count(docs, lang, min_count, max_words)
    counts = counts_snapshot.rows
    key_cols = ["lang", "phrase"]
    candidates = counts.filter(col("n_words") > 1).withColumnRenamed("count", "a")

    # A phrase is at least as frequent as any phrase containing it, so only one-word extensions need checking.
    subphrases = array(
        _phrase_prefix_or_suffix(col("n_words") - 1),
        _phrase_prefix_or_suffix(1 - col("n_words")),
    )
    extension_counts = candidates.select(
        "lang", explode(subphrases).alias("phrase"), "a"
    )
    max_extension_counts = extension_counts.groupBy(*key_cols).agg(
        F.max("a").alias("longer")
    )
    is_nested = 100 * col("longer") >= nested_percent * col("a")
    non_nested = skew_join(
        candidates, max_extension_counts, key_cols, "left_anti", where=is_nested
    )

    min_scores = top_n_per_key(
        _score_splits(non_nested, counts), key_cols, ["score", "cut"]
    ).select(*key_cols, *_SCORE_COLUMNS)
    order = [desc("score"), desc("a"), "phrase"]
    ranked = rank_top_n_per_key(
        min_scores, ["lang"], order, top, "rank", counts_snapshot.totals["rows"]
    )
    return ranked.select("lang", col("rank").cast("bigint"), "phrase", *_SCORE_COLUMNS)


def _score_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Score every two-way split of each candidate, returning one row per split position (``cut``)."""
    totals = materialise_for_join(
        counts.filter(col("n_words") == 0).select("lang", col("count").alias("n"))
    )
    splits = skew_join(candidates, totals, ["lang"])
    splits = splits.withColumn("cut", explode(sequence(lit(1), col("n_words") - 1)))
    for name, word_count in {"l": col("cut"), "r": col("cut") - col("n_words")}.items():
        splits = splits.withColumn("part", _phrase_prefix_or_suffix(word_count))
        splits = skew_join(
            splits,
            counts.select("lang", "phrase", "count").toDF("lang", "part", name),
            ["lang", "part"],
        )
    a, n, left, right = (
        col(name).cast("decimal(38,0)") for name in ("a", "n", "l", "r")
    )
    return splits.withColumn("score", call_function("div", a * n * 1000, left * right))


def _phrase_prefix_or_suffix(word_count: Column) -> Column:
    """Return the first ``word_count`` words of the phrase, or the last ``-word_count`` words if negative."""
    return call_function("substring_index", "phrase", lit(" "), word_count)


def _count(
    docs: DataFrame, lang: ColumnOrName, min_count: int, max_words: int
) -> Snapshot:
    """Count the frequent n-grams. Each language's total word count is stored as the count of the empty phrase."""
    if min(min_count, max_words) < 1:
        raise ValueError("The least count and the most words must be 1 or more")
    language = coalesce(as_column(lang).cast("string"), lit(UNDETERMINED_LANG)).cast(
        "binary"
    )
    texts = docs.select(language.alias("lang"), text_bytes().alias("text"))
    ship_library(docs.sparkSession)
    num_partitions = _partition_count(texts, min_count, max_words)

    def count_candidates() -> DataFrame:
        candidates = Snapshot.take(
            _find_candidate_keys(texts, num_partitions, min_count, max_words),
            keys=F.sum(F.size("survivors")),
        )
        keys = candidates.rows.select(explode("mixed").alias("key"))
        bloom = BloomFilter.of(keys, col("key"), candidates.totals["keys"] or 0)
        counts = _partial_counts(texts, bloom, num_partitions, max_words)
        return _total_counts(
            counts, candidates.rows.drop("mixed"), num_partitions, min_count
        )

    return Snapshot.of_steps(count_candidates, rows=count("*"))


def _partial_counts(
    texts: DataFrame, bloom: BloomFilter, num_partitions: int, max_words: int
) -> DataFrame:
    """Return exact per-task ``counts`` of the n-grams that pass the Bloom filter, one row per hash ``partition``."""
    bloom_broadcast = broadcast_bloom_filter(bloom)

    def passes_filter(hashes: np.ndarray) -> np.ndarray:
        return may_hold(bloom_broadcast.value, mixed(_keys(hashes, num_partitions)))

    def count_passage_ngrams(passage: Passage) -> Iterator[pa.Table]:
        for length, (starts, hashes) in enumerate(
            [passage.words(), *passage.ngrams(max_words, passes_filter)]
        ):
            *phrase_cols, counts = passage.tally(
                starts, length, _keys(hashes, num_partitions).view(np.int64)
            )
            yield pa.table(
                [*phrase_cols, np.full(len(counts), length, np.int32), counts],
                [*_PHRASE_COLUMNS, "count"],
            )

    def count_ngrams(batches: _Batches) -> _Batches:
        tables = (
            table
            for passage in _iter_passages(batches, max_words)
            for table in count_passage_ngrams(passage)
        )
        for aggregated in _sum_phrase_counts(tables, _PHRASES_PER_TASK):
            counts = aggregated.sort_by("key").to_struct_array().combine_chunks()
            partition_ids, offsets = np.unique(
                counts.field("key").to_numpy() >> 32, return_index=True
            )
            count_lists = pa.ListArray.from_arrays(
                np.append(offsets, len(counts)), counts
            )
            yield pa.record_batch(
                {"partition": partition_ids.astype(np.int32), "counts": count_lists}
            )

    return texts.mapInArrow(
        count_ngrams, f"partition int, counts array<struct<{_COUNT_FIELDS}>>"
    )


def _total_counts(
    counts: DataFrame, survivors: DataFrame, num_partitions: int, min_count: int
) -> DataFrame:
    """Sum the partial counts of each partition's candidates. Candidate keys are sorted first to bound memory use."""

    def filter_to_candidates(batches: _Batches) -> Iterator[pa.Table]:
        keys = []
        for batch in batches:
            keys.append(batch["survivors"].flatten())
            rows = pa.Table.from_struct_array(batch["counts"].flatten())
            yield rows.filter(
                pc.or_(
                    pc.is_in(rows["key"], pa.concat_arrays(keys)),
                    pc.equal(rows["n_words"], 0),
                )
            )

    def aggregate_counts(batches: _Batches) -> _Batches:
        for aggregated in _sum_phrase_counts(filter_to_candidates(batches), math.inf):
            yield from aggregated.filter(
                pc.greater_equal(aggregated["count"], min_count)
            ).to_batches()

    partitioned = counts.unionByName(
        survivors, allowMissingColumns=True
    ).repartitionById(num_partitions, "partition")
    totals = partitioned.sortWithinPartitions(isnull("survivors")).mapInArrow(
        aggregate_counts, _COUNT_FIELDS.replace(":", "")
    )
    return totals.select(
        *(col(name).cast("string") for name in ("lang", "phrase")), "n_words", "count"
    )


def _sum_phrase_counts(
    tables: Iterator[pa.Table], max_phrases: float
) -> Iterator[pa.Table]:
    """Sum counts by phrase, flushing a partial result whenever the aggregate exceeds ``max_phrases`` rows."""

    def aggregate(parts: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(parts)
            .group_by(_PHRASE_COLUMNS, use_threads=False)
            .aggregate([("count", "sum")])
        )
        return sums.rename_columns({"count_sum": "count"}).select(
            [*_PHRASE_COLUMNS, "count"]
        )

    buffer = []
    for table in filter(len, tables):
        buffer.append(table)
        if sum(map(len, buffer[1:])) > max(len(buffer[0]), _PHRASES_PER_TASK):
            buffer = [aggregate(buffer)]
            if len(buffer[0]) > max_phrases:
                yield buffer.pop()
    if buffer:
        yield aggregate(buffer)


def _partition_count(texts: DataFrame, min_count: int, max_words: int) -> int:
    """Choose a partition count that bounds the counters per partition, assuming at worst one word per two bytes."""
    max_total_words = (texts.agg(F.sum(F.length("text") + 1)).first()[0] or 0) // 2
    max_counters = _CAPACITY_FACTOR * max_words * max_total_words // min_count
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(shuffle_partitions, max_counters // _COUNTERS_PER_PARTITION + 1)


def _find_candidate_keys(
    texts: DataFrame, num_partitions: int, min_count: int, max_words: int
) -> DataFrame:
    """Return all potentially frequent n-gram keys per ``partition``, raw (``survivors``) and rehashed (``mixed``)."""

    def count_fingerprints(batches: _Batches) -> _Batches:
        ngrams = (
            ngram
            for passage in _iter_passages(batches, max_words)
            for ngram in passage.ngrams(max_words)
        )
        for keys, counts in _count_keys_in_chunks(
            (_keys(hashes, num_partitions) for _, hashes in ngrams), _NGRAMS_PER_TALLY
        ):
            yield from _build_tally_batches(keys, counts)

    def summarise(batches: _Batches) -> _Batches:
        rows = (row for batch in batches for row in zip(*map(as_list, batch.columns)))
        for partition, partition_rows in groupby(rows, itemgetter(0)):
            keys = _merge_tallies(partition_rows, min_count).survivors(
                min_count
            ) | np.uint64(partition << 32)
            key_lists = {
                "survivors": [keys.view(np.int64)],
                "mixed": [mixed(keys).view(np.int64)],
            }
            yield pa.record_batch(
                {"partition": np.array([partition], np.int32), **key_lists}
            )

    partitioned = texts.mapInArrow(count_fingerprints, _TALLY_SCHEMA).repartitionById(
        num_partitions, "partition"
    )
    sorted_counts = partitioned.sortWithinPartitions("partition", desc("mass"))
    return sorted_counts.mapInArrow(
        summarise, "partition int, survivors array<bigint>, mixed array<bigint>"
    )


def _iter_passages(batches: _Batches, max_words: int) -> Iterator[Passage]:
    return (
        passage
        for batch in batches
        for passage in split_passages(batch["text"], batch["lang"], max_words)
    )


def _keys(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Build 64-bit keys with the partition id in the high 32 bits and the fingerprint in the low 32 bits."""
    return (hashes >> 32) * num_partitions & 0xFFFFFFFF00000000 | hashes & 0xFFFFFFFF


def _count_keys_in_chunks(
    parts: Iterator[np.ndarray], size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sorted distinct keys and their counts for each chunk of ``size`` keys."""

    def sort_and_count(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys.sort()
        run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        return keys[run_starts], np.diff(run_starts, append=len(keys))

    buffer, offset = np.empty(size, np.uint64), 0
    for part in parts:
        while len(part):
            head, part = np.split(part, [size - offset])
            buffer[offset : offset + len(head)] = head
            offset = (offset + len(head)) % size
            if not offset:
                yield sort_and_count(buffer)
    if offset:
        yield sort_and_count(buffer[:offset])


def _build_tally_batches(keys: np.ndarray, counts: np.ndarray) -> _Batches:
    """Emit two rows per partition from sorted keys: one with only its total count, one with its exact key counts."""
    key_partitions = (keys >> 32).astype(np.int32)
    starts = np.flatnonzero(np.diff(key_partitions, prepend=-1))
    partition_ids = key_partitions[starts]
    empty = pa.repeat(b"", len(starts))
    names = ["partition", "mass", "once", "repeated"]
    yield pa.record_batch(
        [partition_ids, np.add.reduceat(counts, starts), empty, empty], names
    )

    def pack(values: np.ndarray, mask: np.ndarray) -> pa.Array:
        offsets = (
            np.append(np.searchsorted(key_partitions[mask], partition_ids), len(values))
            * values.itemsize
        )
        return binary_array(values.view(np.uint8), offsets).cast(pa.binary())

    is_singleton = counts == 1
    fingerprints = keys.astype("<u4")
    repeated = np.empty(np.count_nonzero(~is_singleton), _REPEATED_DTYPE)
    repeated["fingerprint"], repeated["count"] = (
        fingerprints[~is_singleton],
        counts[~is_singleton],
    )
    zero_mass = np.zeros(len(starts), np.int64)
    yield pa.record_batch(
        [
            partition_ids,
            zero_mass,
            pack(fingerprints[is_singleton], is_singleton),
            pack(repeated, ~is_singleton),
        ],
        names,
    )


def _merge_tallies(
    rows: Iterator[tuple[int, int, bytes, bytes]], min_count: int
) -> MisraGries:
    """Merge a partition's partial counts. Mass rows must come first so the capacity is final before any merge."""
    summary, total_mass = MisraGries(0), 0
    for _, mass, singleton_bytes, repeated_bytes in rows:
        total_mass += mass
        summary.capacity = _CAPACITY_FACTOR * total_mass // min_count + 1
        singletons = np.frombuffer(singleton_bytes, "<u4")
        repeated = np.frombuffer(repeated_bytes, _REPEATED_DTYPE)
        if not mass:
            summary.merge(singletons, np.ones(len(singletons), np.uint8))
            summary.merge(repeated["fingerprint"], repeated["count"])
    return summary
