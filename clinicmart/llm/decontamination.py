"""Detect and remove documents that contain benchmark test items, even if reordered or partially edited.

Every short word n-gram is a seed. A single corpus scan keeps the seeds that pass a Bloom filter built from the
benchmark's seeds, and these are joined to the item seeds. If the shared seeds could cover enough of an item, the
passages they span are compared with it using greedy string tiling. The item's tile coverage determines the match.

Passages are reconstructed from seed positions, so no text is shuffled or rescanned, regardless of benchmark size.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from clinicmart.functions.columns import bind_once
from clinicmart.llm.hash_filter import broadcast_bloom_filter, may_hold
from clinicmart.llm.rows import pack_row, document_key, unpack_row, without
from clinicmart.llm.tiling import Tile, greedy_tiles, window_hashes
from clinicmart.llm.words import word_tokens
from clinicmart.llm.workers import map_texts, small_batches, text_bytes
from clinicmart.operators.bloom import BloomFilter
from clinicmart.operators.joins import skew_join
from clinicmart.operators.ranking import top_n_per_key
from clinicmart.sources.scratch import Snapshot, snapshot
from clinicmart.sources.sizing import (
    broadcast_if_small,
    materialise_for_join,
    snapshot_with_size,
)

# Almost no corpus seeds match an item, so the Bloom filter needs a much lower false positive rate than usual.
_FILTER_BITS_PER_SEED = 128
# Seeds with more benchmark occurrences than this are frequent, e.g. those in an instruction prefixed to many items.
_FEW_POSITIONS_THRESHOLD = 8
_PLACEHOLDER_WORD = 0

_SEEDED_ITEM_SCHEMA = "struct<n_words: int, words: binary, seeds: array<bigint>>"
_OVERLAP_SCHEMA = (
    "coverage double, tiles array<struct<item_word: int, doc_word: int, words: int>>"
)

SeedPositions = tuple[int, Sequence[int]]
Overlap = tuple[float, list[Tile]]


@dataclass(frozen=True)
class OverlapRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Tiles of at least ``tile_words`` words must cover at least the ``coverage`` fraction of the item and at least
    ``min_words`` words. An item shorter than ``min_words`` must be fully covered, and one shorter than a tile must
    match contiguously.
    """

    tile_words: int = 4
    coverage: float = 0.5
    min_words: int = 10

    def __post_init__(self):
        if self.tile_words < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                "A tile needs a word at least, and the coverage must be above 0 and at most 1"
            )

    def seed_words(self, item_length: int) -> int:
        """Return an item's seed length in words, which is also its minimum tile length."""
        return min(self.tile_words, item_length)

    def is_met(self, covered_words: int, item_length: int) -> bool:
        """Return whether ``covered_words`` meets the thresholds for an item of ``item_length`` words."""
        return covered_words / item_length >= self.coverage and covered_words >= min(
            self.min_words, item_length
        )

    def words_needed(self, item_length: Column) -> Column:
        """Return a lower bound on the number of covered words needed to meet the rule."""
        min_covered = ceil(item_length * self.coverage * (1 - 1e-12))
        return greatest(min_covered, least(lit(self.min_words), item_length)).cast(
            "int"
        )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row for each document and each benchmark item (``item_id``, ``text``) it contains.

    The output columns are ``doc_id``, ``item_id``, the item's ``coverage``, and ``tiles``. Each tile has zero-based
    start offsets ``item_word`` and ``doc_word`` and a length in ``words``. Matching ignores case, punctuation and
    Unicode compatibility forms. Texts of any length are searched in full, and texts without words never match.
    Items are deduplicated, but duplicate documents are each reported. If either input is empty, no rows are
    returned.
    """
    overlaps = _compute_overlaps(docs, benchmark, rule).withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )
    return overlaps.select("key.doc_id", "item_id", "coverage", "tiles")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add a ``contaminated`` flag to each document, plus the ``find_overlaps`` columns of its highest-coverage item.

    Ties are broken by the lowest ``item_id``. The overlap columns are null for clean documents. Input columns with
    any of these four names are overwritten.
    """
    overlaps = _compute_overlaps(docs, benchmark, rule)
    best_matches = materialise_for_join(
        top_n_per_key(
            overlaps, ["key"], [desc("coverage"), asc_nulls_last("item_id"), "tiles"]
        )
    )
    flagged = skew_join(
        pack_row(docs, key=document_key()), best_matches, ["key"], "left"
    )
    flagged = flagged.withColumn("contaminated", isnotnull("coverage"))
    return unpack_row(flagged, "contaminated", "item_id", "coverage", "tiles")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the documents matched by ``find_overlaps`` and return the remaining rows unchanged."""
    return without(docs, document_key(), _compute_overlaps(docs, benchmark, rule))


def tile_shared_seeds(
    item_words: np.ndarray, shared_seeds: Iterable[SeedPositions], rule: OverlapRule
) -> Overlap | None:
    """Compute an item's coverage and tiles from its seeds' positions in a text. Return None if the rule is not met.

    Tiles consist of shared seeds, so words outside those seeds do not affect the result.
    """
    seed_length, (seeds, positions) = rule.seed_words(len(item_words)), zip(
        *shared_seeds
    )
    item_seeds = window_hashes(item_words, seed_length).view(np.int64).tolist()
    item_positions = {seed: position for position, seed in enumerate(item_seeds)}
    item_indices = np.repeat(
        [item_positions[seed] for seed in seeds], list(map(len, positions))
    )[:, None] + np.arange(seed_length)
    text_indices, first_indices = np.unique(
        np.concatenate(positions)[:, None] + np.arange(seed_length), return_index=True
    )

    gaps = np.flatnonzero(np.diff(text_indices) > 1) + 1
    passages = np.insert(
        item_words[item_indices.flat[first_indices]], gaps, _PLACEHOLDER_WORD
    )
    text_offsets = np.insert(text_indices, gaps, -1)
    passage_tiles = greedy_tiles(item_words, passages, seed_length)
    tiles = [
        tile._replace(text_start=int(text_offsets[tile.text_start]))
        for tile in passage_tiles
    ]
    covered_words = sum(tile.length for tile in tiles)
    return (
        (covered_words / len(item_words), tiles)
        if rule.is_met(covered_words, len(item_words))
        else None
    )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return the overlap for each matching document ``key`` and ``item_id``, with the key's row count (``copies``)."""

    def build_overlaps() -> DataFrame:
        items = _items(benchmark, rule)
        with small_batches(docs.sparkSession):
            hits = snapshot(_find_seed_hits(docs, items))
        return _tiled(
            _find_candidate_pairs(hits, items.rows, rule),
            hits,
            broadcast_if_small(items),
            rule,
        )

    return Snapshot.of_steps(build_overlaps).rows


def _items(benchmark: DataFrame, rule: OverlapRule) -> Snapshot:
    """Snapshot each distinct ``item`` with its packed ``words`` and ordered ``seeds``, skipping items with no words."""

    def tokenise_item(text: bytes) -> list[tuple[int, bytes, np.ndarray]]:
        words = word_tokens(text)
        seeds = window_hashes(words, rule.seed_words(len(words))).view(np.int64)
        return [(len(words), words.tobytes(), seeds)] if len(words) else []

    tokenised = map_texts(
        benchmark.sparkSession, tokenise_item, f"array<{_SEEDED_ITEM_SCHEMA}>"
    )
    item_key = struct("item_id", xxhash64(text_bytes()).alias("digest")).alias("item")
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .select(item_key, inline(tokenised))
    )
    return snapshot_with_size(
        items.withColumn("needed", rule.words_needed(col("n_words"))),
        seeds=F.sum(size("seeds")),
        seed_lengths=collect_set(least("n_words", lit(rule.tile_words))),
        fewest_needed=F.min("needed"),
    )


def _find_seed_hits(docs: DataFrame, items: Snapshot) -> DataFrame:
    """Return each document ``key`` and ``seed`` that passes the Bloom filter, with its positions (``places``)."""
    seeds = items.rows.select(explode("seeds").alias("seed"))
    bloom = broadcast_bloom_filter(
        BloomFilter.of(
            seeds, col("seed"), items.totals["seeds"] or 0, _FILTER_BITS_PER_SEED
        )
    )
    seed_lengths = list(items.totals["seed_lengths"])
    min_covered = items.totals["fewest_needed"] or 0

    def find_hits(text: bytes) -> list[SeedPositions]:
        words = word_tokens(text)
        positions_by_seed = {}
        max_covered = 0
        for length in seed_lengths:
            hashes = window_hashes(words, length)
            positions = np.flatnonzero(may_hold(bloom.value, hashes))
            max_covered += length * len(positions)
            for seed, position in zip(
                hashes[positions].view(np.int64).tolist(), positions.tolist()
            ):
                positions_by_seed.setdefault(seed, []).append(position)
        return list(positions_by_seed.items()) if max_covered >= min_covered else []

    hits = map_texts(
        docs.sparkSession, find_hits, "array<struct<seed: bigint, places: array<int>>>"
    )
    return docs.select(document_key().alias("key"), inline(hits))


def _find_candidate_pairs(
    hits: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return the (``key``, ``item``) pairs whose shared seeds could meet the coverage threshold.

    An item's most frequent seeds are assumed to match and left out of the join, provided they cannot meet the
    threshold alone. This avoids a join explosion on boilerplate shared by many items and documents, without missing
    any overlap.
    """
    seed_positions = items.select(
        "item", "n_words", "needed", posexplode("seeds").alias("place", "seed")
    )
    frequent_seeds = materialise_for_join(
        seed_positions.groupBy("seed")
        .count()
        .where(col("count") > _FEW_POSITIONS_THRESHOLD)
    )
    by_item = (
        skew_join(seed_positions, frequent_seeds, ["seed"], "left")
        .fillna(0, ["count"])
        .groupBy("item", "n_words", "needed")
    )
    seeds = sort_array(collect_list(struct("place", "seed", "count")))

    def max_seed_count_per_word(seeds: Column) -> Column:
        def max_seed_count(position: Column) -> Column:
            return greatest(
                lit(0),
                *(
                    get(seeds, position - offset)["count"]
                    for offset in range(rule.tile_words)
                ),
            )

        return sort_array(
            transform(sequence(lit(0), col("n_words") - 1), max_seed_count), asc=False
        )

    def compute_assumed_coverage(counts: Column) -> Column:
        cutoff = greatest(get(counts, col("needed") - 1), lit(_FEW_POSITIONS_THRESHOLD))
        return struct(
            cutoff.alias("above"),
            size(F.filter(counts, lambda count: count > cutoff)).alias("words"),
        )

    selective_seeds = (
        by_item.agg(seeds.alias("seeds"))
        .withColumn(
            "granted",
            bind_once(
                bind_once(col("seeds"), max_seed_count_per_word),
                compute_assumed_coverage,
            ),
        )
        .select(
            "item",
            "granted.above",
            (col("needed") - col("granted.words")).alias("missing"),
            inline("seeds"),
        )
        .where(col("count") <= col("above"))
        .groupBy("item", "missing", "seed")
        .agg((F.count("*") * rule.tile_words).alias("most_covered"))
    )
    pairs = skew_join(
        hits.drop("places"), materialise_for_join(selective_seeds), ["seed"]
    ).groupBy("key", "item", "missing")
    return (
        pairs.agg(F.sum("most_covered").alias("most_covered"))
        .where("most_covered >= missing")
        .select("key", "item")
    )


def _tiled(
    candidates: DataFrame, hits: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    overlap_type = DataType.fromDDL(_OVERLAP_SCHEMA)
    arrow_type = to_arrow_type(overlap_type)

    def tile_batch(words: pa.Array, shared_seeds: pa.Array) -> pa.Array:
        def compute_overlap(
            packed_words: pa.Scalar, seeds: pa.Scalar
        ) -> Overlap | None:
            seed_positions = zip(
                *(
                    column.to_numpy(zero_copy_only=False).tolist()
                    for column in seeds.values.flatten()
                )
            )
            return tile_shared_seeds(
                np.frombuffer(packed_words.as_py(), np.uint64), seed_positions, rule
            )

        return pa.array(list(map(compute_overlap, words, shared_seeds)), arrow_type)

    seed_col = explode(array_distinct("seeds")).alias("seed")
    candidate_seeds = skew_join(candidates, items, ["item"]).select(
        "key", "item", seed_col
    )
    shared_seeds = collect_set(struct("seed", "places"))
    pairs = (
        skew_join(hits, materialise_for_join(candidate_seeds), ["key", "seed"])
        .groupBy("key", "item")
        .agg(
            shared_seeds.alias("shared"),
            floor(F.count("*") / size(shared_seeds)).alias("copies"),
        )
    )
    overlap = inline(array(arrow_udf(tile_batch, overlap_type)("words", "shared")))
    tiled = skew_join(pairs, items, ["item"]).select(
        "key", "item.item_id", "copies", overlap
    )
    return tiled.where(isnotnull("coverage"))
