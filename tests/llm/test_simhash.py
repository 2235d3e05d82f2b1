import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from clinicmart.llm.hamming import find_hamming_pairs
from clinicmart.llm.jobs import near_duplicates
from clinicmart.llm.simhash import drop_near_duplicates, simhash
from clinicmart.sources import sizing
from tests.helpers import to_multiset, create_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [f"{xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def cluster_by_hamming_distance(fingerprints, radius):
    return find_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(set(fingerprints), 2)
            if distance(*pair) <= radius
        ),
    )


def make_chained_and_dense_fingerprints():
    """Build fingerprint chains with steps near the Hamming radius, plus a dense cluster differing in only a few bits."""
    rng = random.Random(1)
    fingerprints = {0, 2**64 - 1, 2**63}
    for _ in range(40):
        fingerprint = rng.getrandbits(64)
        for _ in range(6):
            fingerprints.add(
                fingerprint := fingerprint
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            )
    fingerprints.update(fingerprint ^ rng.getrandbits(14) << 42 for _ in range(150))
    return [fingerprint - (fingerprint >> 63 << 64) for fingerprint in fingerprints]


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "a b c", "a b c d", "a b c d e", "É é\xa0x\x1cy Z\x0bz " * 3],
)
def test_simhash_matches_reference_for_short_texts_and_ties(text):
    assert simhash(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("radius", "max_variants"), [(4, 2**21), (3, 2**21), (4, 20_000)]
)
def test_hamming_pairs_produce_same_components_as_brute_force(
    spark, radius, max_variants
):
    fingerprints = make_chained_and_dense_fingerprints()
    df = create_df(
        spark, "fingerprint bigint", [(fingerprint,) for fingerprint in fingerprints]
    ).coalesce(2)
    edges = find_hamming_pairs(df, radius, max_variants=max_variants).collect()
    assert len(set(edges)) == len(edges)
    assert all(low < high and distance(low, high) <= radius for low, high in edges)
    assert find_connected_components(
        fingerprints, edges
    ) == cluster_by_hamming_distance(fingerprints, radius)


@pytest.fixture(scope="module")
def rows_and_groups():
    """Return (row, fingerprint, component) tuples for edge-case rows and incrementally extended versions of a text."""
    variants = [
        generate_text(20, 1500)
        + "".join(f" {generate_text(step, 12)}" for step in range(steps))
        for steps in range(25)
    ]
    rows = make_edge_case_rows() + [
        (100 - index, text, "en", "web") for index, text in enumerate(variants)
    ]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    components = cluster_by_hamming_distance(fingerprints, 4)
    assert any(
        distance(*pair) > 4
        for members in components.values()
        for pair in combinations(members, 2)
    )
    return [
        (row, fingerprint, components[fingerprint])
        for row, fingerprint in zip(rows, fingerprints)
    ]


def get_min_id_in_group(rows_and_groups, group):
    return min(
        (
            row[0]
            for row, _, row_group in rows_and_groups
            if row_group == group and row[0] is not None
        ),
        default=None,
    )


def test_near_duplicates_are_clustered_transitively(spark, rows_and_groups):
    result = near_duplicates(
        spark, {"documents": documents(spark, [row for row, *_ in rows_and_groups])}
    )
    assert to_multiset(result) == to_multiset(
        (row[0], f"{fingerprint:016x}", get_min_id_in_group(rows_and_groups, group))
        for row, fingerprint, group in rows_and_groups
    )


@pytest.mark.parametrize("limit", [0, sizing.MAX_BROADCAST_BYTES])
def test_deduplication_keeps_one_row_per_group(strained_spark, monkeypatch, limit):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", limit)
    rows = make_edge_case_rows()
    docs_df = documents(strained_spark, rows)
    duplicate_rows = [rows[1], rows[2], rows[6], rows[8], rows[9]]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df) == to_multiset(
        (*row, *CONFLICTING_COLUMNS)
        for row in (to_multiset(rows) - to_multiset(duplicate_rows)).elements()
    )


def test_empty_input_returns_no_rows(spark, no_documents):
    assert near_duplicates(spark, {"documents": no_documents}).isEmpty()
