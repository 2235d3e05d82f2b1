"""Link 64-bit fingerprints within a Hamming distance using meet-in-the-middle ball hashing.

Two fingerprints within distance ``d`` share a variant within half of ``d`` of both. Each fingerprint therefore
emits all its variants within half the radius. The variants are shuffled, and fingerprints that collide on a
variant are verified and linked.

At radius 4 a fingerprint has 2,081 variants, too many to shuffle as separate rows. The shuffle key is the
variant's bit prefix (``head``). All variants of a fingerprint that share a prefix are shuffled as a single row,
a bundle, which the receiving task expands. A hot prefix with too many variants for one task is extended until
it is within the limit. This handles both larger corpora and skew from dense clusters of near-duplicates.
"""

from functools import lru_cache, reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    lit,
    shiftleft,
    shiftrightunsigned,
)

from clinicmart.llm.workers import ship_library
from clinicmart.operators.joins import skew_join
from clinicmart.sources.sizing import materialise_for_join

MAX_VARIANTS_PER_PREFIX = 2**21

_FINGERPRINT_BITS = 64
_PREFIX_LENGTHS = (8, 12, 16, 20, 24, 28, 32, 40, 48, 56, _FINGERPRINT_BITS)


def find_hamming_pairs(
    fingerprints: DataFrame, radius: int, *, max_variants: int = MAX_VARIANTS_PER_PREFIX
) -> DataFrame:
    """Return distinct pairs (``low``, ``high``) of fingerprints that differ in at most ``radius`` bits.

    The input must be a materialised table of distinct, non-null ``fingerprint`` values. Fingerprints that collide
    on a variant are linked only to the one nearest that variant, which gives the same connected components as
    emitting every pair within the radius. ``max_variants`` bounds per-task memory and does not affect the result.
    """
    if radius < 0:
        raise ValueError("The radius must not be negative")
    max_flips = (radius + 1) // 2
    # A bundle's stem is its fingerprint with the prefix bit flips applied.
    bundles = fingerprints.select("fingerprint", col("fingerprint").alias("stem"))
    finalised_bundles = []
    for prev_length, prefix_length in zip((0, *_PREFIX_LENGTHS), _PREFIX_LENGTHS):
        bundles = _extend_prefixes(bundles, prev_length, prefix_length, max_flips)
        hot_prefixes = materialise_for_join(
            _find_hot_prefixes(bundles, prefix_length, max_flips, max_variants)
        )
        if prefix_length == _FINGERPRINT_BITS or hot_prefixes.isEmpty():
            break
        finalised_bundles.append(
            skew_join(bundles, hot_prefixes, ["head"], "left_anti")
        )
        bundles = skew_join(bundles, hot_prefixes, ["head"], "left_semi")

    def find_pairs(prefix_group: pa.Table) -> pa.Table:
        return _find_colliding_pairs(prefix_group, max_flips, radius)

    ship_library(fingerprints.sparkSession)
    by_prefix = reduce(DataFrame.unionByName, finalised_bundles, bundles).groupBy(
        "head_length", "head"
    )
    return by_prefix.applyInArrow(find_pairs, "low bigint, high bigint").distinct()


@lru_cache(maxsize=64)
def _hamming_ball_masks(bits: int, flips: int) -> np.ndarray:
    """Return all masks over the lowest ``bits`` bits with at most ``flips`` bits set."""
    bit_combinations = (
        positions
        for count in range(flips + 1)
        for positions in combinations(range(bits), count)
    )
    return np.array(
        [
            sum(1 << position for position in positions)
            for positions in bit_combinations
        ],
        np.uint64,
    )


def _select_by_remaining_flips(choices: list[Column], max_flips: int) -> Column:
    return array(*choices)[
        max_flips - bit_count(col("stem").bitwiseXOR(col("fingerprint")))
    ]


def _extend_prefixes(
    bundles: DataFrame, prev_length: int, prefix_length: int, max_flips: int
) -> DataFrame:
    """Split each bundle into one row per allowed combination of flips in the added prefix bits."""
    masks = [
        lit(_hamming_ball_masks(prefix_length - prev_length, flips).astype(np.int64))
        for flips in range(max_flips + 1)
    ]
    exploded = bundles.select(
        "fingerprint",
        "stem",
        explode(_select_by_remaining_flips(masks, max_flips)).alias("flips"),
    )
    stem = col("stem").bitwiseXOR(shiftleft("flips", _FINGERPRINT_BITS - prefix_length))
    prefix = shiftrightunsigned(stem, _FINGERPRINT_BITS - prefix_length)
    return exploded.select(
        "fingerprint",
        stem.alias("stem"),
        prefix.alias("head"),
        lit(prefix_length).alias("head_length"),
    )


def _find_hot_prefixes(
    bundles: DataFrame, prefix_length: int, max_flips: int, max_variants: int
) -> DataFrame:
    sizes = [
        lit(
            sum(
                comb(_FINGERPRINT_BITS - prefix_length, count)
                for count in range(flips + 1)
            )
        )
        for flips in range(max_flips + 1)
    ]
    variant_counts = bundles.groupBy("head").agg(
        F.sum(_select_by_remaining_flips(sizes, max_flips)).alias("variants")
    )
    return variant_counts.filter(col("variants") > max_variants).select("head")


def _find_colliding_pairs(bundles: pa.Table, max_flips: int, radius: int) -> pa.Table:
    fingerprints, stems = (
        bundles[name].to_numpy().view(np.uint64) for name in ("fingerprint", "stem")
    )
    remaining_flips = max_flips - np.bitwise_count(fingerprints ^ stems)
    variants, bundle_indices = _find_shared_variants(
        stems, remaining_flips, _FINGERPRINT_BITS - bundles["head_length"][0].as_py()
    )

    # With an odd radius, two fingerprints sharing a variant may exceed the radius by one bit. However, any two
    # within the radius of each other are also within the radius of the fingerprint nearest to the variant.
    source_fingerprints = fingerprints[bundle_indices]
    order = np.lexsort(
        (
            source_fingerprints,
            np.bitwise_count(source_fingerprints ^ variants),
            variants,
        )
    )
    variants = variants[order]
    bundle_indices = bundle_indices[order].astype(np.int64)
    nearest_indices = bundle_indices[np.searchsorted(variants, variants)]
    pairs = np.unique(
        (nearest_indices * len(stems) + bundle_indices)[
            nearest_indices != bundle_indices
        ]
    )
    left, right = (fingerprints[indices] for indices in np.divmod(pairs, len(stems)))
    within_radius = np.bitwise_count(left ^ right) <= radius
    left = left[within_radius].view(np.int64)
    right = right[within_radius].view(np.int64)
    return pa.table({"low": np.minimum(left, right), "high": np.maximum(left, right)})


def _find_shared_variants(
    stems: np.ndarray, remaining_flips: np.ndarray, suffix_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the bundles and return the variants that occur in more than one, with their bundle indices."""
    variants, bundle_indices = [], []
    for flips in np.unique(remaining_flips).tolist():
        indices = np.flatnonzero(remaining_flips == flips)
        masks = _hamming_ball_masks(suffix_bits, flips)
        variants.append((stems[indices, None] ^ masks).ravel())
        bundle_indices.append(np.repeat(indices.astype(np.int32), len(masks)))
    variants = np.concatenate(variants)
    bundle_indices = np.concatenate(bundle_indices)
    sorted_variants = np.sort(variants)
    duplicates = sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
    if not len(duplicates):
        return variants[:0], bundle_indices[:0]
    is_shared = pc.is_in(variants, pa.array(duplicates)).to_numpy(zero_copy_only=False)
    return variants[is_shared], bundle_indices[is_shared]
