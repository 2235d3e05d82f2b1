"""Near-duplicate document detection with SimHash (Charikar, 2002).

Texts that share most of their word shingles get fingerprints with a small Hamming distance. Fingerprints
are deduplicated before the search in ``hamming``, so exact duplicates add nothing to the cost of the
search.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, struct
from xxhash import xxh64_intdigest

from clinicmart.llm.hamming import find_hamming_pairs
from clinicmart.llm.rows import pack_row, document_key, unpack_row, without
from clinicmart.llm.workers import map_texts, small_batches
from clinicmart.operators.graphs import connected_components
from clinicmart.operators.joins import (
    lookup_by_foreign_key,
    prefilter_by_keys,
    skew_join,
)
from clinicmart.operators.ranking import deduplicate_by_key
from clinicmart.sources.scratch import Snapshot, snapshot

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLES_PER_BATCH = 50_000


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash fingerprint of a UTF-8 text as a signed 64-bit integer.

    Words are split on ASCII whitespace, and A-Z is lowercased. A bit is set if it is set in the XXH64 of
    more than half of the shingles, including duplicates. A text shorter than a shingle is treated as one
    shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Fingerprints that differ in at most ``max_distance`` bits are linked. ``component_id`` is the lowest
    ``doc_id`` in the connected component, and is null only if all its ids are null. Null, empty and blank
    texts share fingerprint 0, and long texts are not truncated. Duplicate rows each get a result row, empty
    input gives empty output, and other columns are ignored regardless of their names.
    """
    members = _assign_components(docs, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", "group"
    )
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return skew_join(members, component_ids, ["group"]).drop("group")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, unchanged, from each component of ``near_duplicate_groups``.

    The row with the lowest ``doc_id`` is retained. Null ids sort last, and a hash of the text breaks ties.
    Retained texts are shuffled only if their row has exact duplicates.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    sort_key = struct(isnull("key.doc_id"), "key")
    groups = members.groupBy("group").agg(
        F.min(sort_key)["key"].alias("keeper"), count("*").alias("rows")
    )
    candidates = skew_join(members, groups.filter(col("rows") > 1), ["group"])
    key_counts = candidates.groupBy(
        "key", (col("key") == col("keeper")).alias("stays")
    ).count()
    duplicates = Snapshot.take(
        key_counts.filter(~col("stays") | (col("count") > 1)),
        repeated=count_if("stays"),
    )
    retained = without(docs, document_key(), duplicates.rows)
    if not duplicates.totals["repeated"]:
        return retained
    keys_to_restore = duplicates.rows.filter("stays").select("key")
    (rows,) = prefilter_by_keys(keys_to_restore, pack_row(docs, key=document_key()))
    return retained.union(
        unpack_row(
            deduplicate_by_key(
                skew_join(rows, keys_to_restore, ["key"], "left_semi"), ["key"]
            )
        )
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's ``key``, ``fingerprint`` and ``group`` (the lowest fingerprint in its component)."""
    if shingle_words < 1:
        raise ValueError("A shingle must have at least one word")
    fingerprint = map_texts(
        docs.sparkSession, partial(simhash, shingle_words=shingle_words), "bigint"
    )
    with small_batches(docs.sparkSession):
        fingerprints = snapshot(
            docs.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
        )
    edges = find_hamming_pairs(
        snapshot(fingerprints.select("fingerprint").distinct()), max_distance
    )
    components = connected_components(edges, "low", "high")
    with_components = lookup_by_foreign_key(
        fingerprints, "fingerprint", components, "node", group="component"
    )
    return with_components.withColumn("group", coalesce("group", "fingerprint"))
