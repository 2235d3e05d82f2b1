"""Bloom filters built from native Spark expressions, for key sets too large to broadcast.

All bits for a key fall in one 64-bit word (Putze, Sanders and Singler, 2007), so a filter is built with a grouped
``bit_or``, and a membership test is a single array lookup inside the scan's generated code.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    flatten,
    floor,
    get,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
)

from clinicmart.sources.scratch import snapshot

BITS_PER_KEY = 16
MAX_FILTER_BYTES = 64 * 1024 * 1024

# The low 24 bits of a hash select four bits within a word; the remaining bits select the word.
BIT_SHIFTS = (0, 6, 12, 18)
WORD_SHIFT = 24

_MIN_USEFUL_BITS_PER_KEY = 3
_WORDS_PER_PAGE = 1024


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over 64-bit hashes, with no false negatives. ``table`` has one row holding the ``words`` array.

    At 16 bits per key the false positive rate is about 1 in 200. Size is capped at ``MAX_FILTER_BYTES``; beyond
    that, more keys only raise the false positive rate.
    """

    table: DataFrame
    word_count: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key_hash: Column,
        key_count: int,
        bits_per_key: int = BITS_PER_KEY,
    ) -> "BloomFilter":
        """Build a filter from the ``key_hash`` of each row, sized for about ``key_count`` keys."""
        word_count = min(key_count * bits_per_key // 64 + 1, MAX_FILTER_BYTES // 8)
        masks = rows.select(
            _word_index(key_hash, word_count).alias("place"),
            _bit_mask(key_hash).alias("bits"),
        )
        zero_words = rows.sparkSession.range(word_count).withColumn("bits", lit(0))
        words = (
            masks.union(zero_words).groupBy("place").agg(bit_or("bits").alias("bits"))
        )
        pages = words.groupBy(floor(col("place") / _WORDS_PER_PAGE).alias("page")).agg(
            _collect_sorted("place", "bits")
        )
        return cls(
            snapshot(
                pages.agg(_collect_sorted("page", "bits")).select(
                    flatten("bits").alias("words")
                )
            ),
            word_count,
        )

    @staticmethod
    def suits(key_count: int) -> bool:
        """Return whether a filter with this many keys would still reject most non-members."""
        return key_count * _MIN_USEFUL_BITS_PER_KEY <= MAX_FILTER_BYTES * 8

    def may_hold(self, key_hash: Column) -> Column:
        """Test whether a hash might be in the set. False means it is definitely absent."""
        word = get(self.table.scalar(), _word_index(key_hash, self.word_count))
        return bitwise_not(word).bitwiseAND(_bit_mask(key_hash)) == 0


def _word_index(key_hash: Column, word_count: int) -> Column:
    return (shiftrightunsigned(key_hash, WORD_SHIFT) % word_count).cast("int")


def _bit_mask(key_hash: Column) -> Column:
    one = lit(1).cast("bigint")
    bit_positions = (
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in BIT_SHIFTS
    )
    return reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, position) for position in bit_positions),
    )


def _collect_sorted(place: str, value_col: str) -> Column:
    return sort_array(collect_list(struct(place, value_col)))[value_col].alias(
        value_col
    )
