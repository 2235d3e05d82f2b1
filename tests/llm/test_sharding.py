import heapq
import random
import zlib
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from clinicmart.llm.jobs import document_shards
from clinicmart.llm.sharding import _generate_quotas, assign_shards, write_shards
from tests.helpers import to_multiset, create_df
from tests.llm.corpus import make_edge_case_rows


def reference_shard_assignment(sizes, num_shards):
    """Assign each size to the least-loaded shard and count the (size, shard) pairs. Expects descending sizes."""
    heap = [(0, shard) for shard in range(num_shards)]
    assignments = []
    for size in sizes:
        load, shard = heapq.heappop(heap)
        heapq.heappush(heap, (load + size, shard))
        assignments.append((size, shard))
    return Counter(assignments)


def assert_slots_are_contiguous(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 500), st.integers(1, 12) | st.integers(1, 3000), max_size=8
    ),
    st.integers(1, 9),
)
def test_histogram_quotas_match_per_group_assignment(histogram, num_shards):
    quotas = list(_generate_quotas(sorted(histogram.items(), reverse=True), num_shards))
    ranked = [
        (size, shard, rank)
        for size, shard, first, last in quotas
        for rank in range(first, last + 1)
    ]
    expected = reference_shard_assignment(
        sorted(Counter(histogram).elements(), reverse=True), num_shards
    )
    assert Counter((size, shard) for size, shard, _ in ranked) == expected
    assert {(size, rank) for size, _, rank in ranked} == {
        (size, rank + 1) for size, count in histogram.items() for rank in range(count)
    }


def test_skewed_shard_assignment_matches_reference_and_round_trips(
    strained_spark, tmp_path
):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.choice([5, 5, 5, 9, 40]), 0 if doc_id % 3 == 0 else doc_id, "x")
        for doc_id in range(150)
    ]
    rows += [(150, None, None, "x"), (151, -4, None, "x")]
    df = create_df(
        strained_spark, "doc_id bigint, size bigint, group bigint, slot string", rows
    )
    assigned_df = assign_shards(df, 4, size="size", group="group")
    result = assigned_df.collect()

    group_sizes = Counter()
    for row in result:
        group_sizes[row.group, row.shard] += max(row.size or 0, 0)
    assert len(group_sizes) == len({row[2] for row in rows})
    assignments = Counter(
        (max(size, 1), shard) for (_, shard), size in group_sizes.items()
    )
    assert assignments == reference_shard_assignment(
        sorted((size for size, _ in assignments.elements()), reverse=True), 4
    )
    assert_slots_are_contiguous(result)
    assert assigned_df.columns == ["doc_id", "size", "group", "shard", "slot"]

    write_shards(assigned_df, str(tmp_path / "shards"))
    assert to_multiset(
        strained_spark.read.parquet(str(tmp_path / "shards")).select(
            *assigned_df.columns
        )
    ) == to_multiset(result)


def test_assigns_all_edge_case_documents_and_colocates_identical_texts(
    spark, odd_documents
):
    result = document_shards(spark, {"documents": odd_documents}, shards=5).collect()
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert to_multiset(row[:3] for row in result) == to_multiset(
        (doc_id, len(raw) + 16, zlib.crc32(raw)) for doc_id, raw in encoded
    )
    assert len({(row.text_crc32, row.shard) for row in result}) == len(
        {raw for _, raw in encoded}
    )
    assert {row.shard for row in result} == set(range(5))
    assert_slots_are_contiguous(result)


def test_empty_input_returns_no_rows(spark, no_documents):
    assert document_shards(spark, {"documents": no_documents}).isEmpty()
