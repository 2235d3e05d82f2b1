import math
from collections import Counter
from itertools import accumulate
from statistics import fmean, pvariance
from struct import pack

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, length, lit, when
from xxhash import xxh64_intdigest

from clinicmart.llm.jobs import source_mixture
from clinicmart.llm.mixing import mix_sources
from tests.helpers import get_executed_plan
from tests.llm.corpus import CONFLICTING_COLUMNS, make_edge_case_rows


@pytest.fixture(scope="module")
def uneven_sources(spark):
    """Return equal-length documents: 8,000 from the web, 1,900 from books and 100 with a null source."""
    source = when(col("id") < 8000, "web").when(col("id") < 9900, "books")
    return spark.range(10_000).select(
        col("id").alias("doc_id"), lit("text").alias("text"), source.alias("source")
    )


def test_copy_counts_follow_poisson_distribution_per_source(uneven_sources):
    rows = mix_sources(uneven_sources, {"web": 4, "books": 3.8, None: 2.2}).collect()
    assert {row.source: row.rate for row in rows} == pytest.approx(
        {"web": 0.5, "books": 2.0, None: 22.0}
    )
    copies = Counter(row.doc_id for row in rows)
    for ids, rate in ((range(8000), 0.5), (range(8000, 9900), 2.0)):
        histogram = Counter(copies[doc_id] for doc_id in ids)
        for count in range(6):
            expected = len(ids) * math.exp(-rate) * rate**count / math.factorial(count)
            assert abs(histogram[count] - expected) <= 4 * math.sqrt(expected) + 1
    assert fmean(copies[doc_id] for doc_id in range(9900, 10_000)) == pytest.approx(
        22, abs=2
    )
    assert len({(row.doc_id, row["copy"]) for row in rows}) == len(rows)


def test_high_rate_split_across_draws_preserves_mean_and_variance(uneven_sources):
    copies = (
        mix_sources(uneven_sources, {None: 1, "absent": 5}, epochs=10)
        .groupBy("doc_id")
        .count()
        .collect()
    )
    counts = [row["count"] for row in copies]
    assert len(counts) == 100
    assert fmean(counts) == pytest.approx(1000, abs=13)
    assert pvariance(counts) == pytest.approx(1000, rel=0.5)


def test_order_is_shuffled_and_depends_only_on_seed(uneven_sources):
    mixed_df = mix_sources(uneven_sources)
    rows = mixed_df.collect()
    assert "Python" not in get_executed_plan(mixed_df)
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    web_share = math.sqrt(8000) / sum(map(math.sqrt, (8000, 1900, 100)))
    for sample in (rows[:2000], rows[-2000:]):
        assert fmean(row.source == "web" for row in sample) == pytest.approx(
            web_share, abs=0.04
        )
    assert mix_sources(uneven_sources.repartition(3)).select("doc_id").collect() == [
        row[:1] for row in rows
    ]
    assert mix_sources(uneven_sources, seed=1).take(5) != rows[:5]


def test_preserves_columns_of_edge_case_documents(spark, odd_documents):
    mixed_df = source_mixture(
        spark, {"documents": odd_documents}, temperature=1.0, epochs=12.0
    )
    assert mixed_df.columns[4:-4] == [
        name for name in CONFLICTING_COLUMNS if name not in ("rate", "copy")
    ]
    actual = (
        mixed_df.select("doc_id", length("text"), "lang", "source", F.round("rate", 6))
        .distinct()
        .collect()
    )
    expected = {
        (doc_id, None if text is None else len(text), *rest, 12.0)
        for doc_id, text, *rest in make_edge_case_rows()
    }
    assert set(map(tuple, actual)) == expected


def test_input_without_text_returns_no_rows_and_negative_weight_raises(
    no_documents, odd_documents
):
    assert mix_sources(no_documents).isEmpty()
    assert mix_sources(odd_documents.filter(isnull("text"))).isEmpty()
    with pytest.raises(ValueError):
        mix_sources(odd_documents, {"web": -1})


def test_copy_counts_match_reference_inverse_cdf_sampling(uneven_sources):
    def sample_copy_count(doc_id, rate):
        doc_hash = xxh64_intdigest(
            b"text",
            xxh64_intdigest(pack("<q", doc_id), xxh64_intdigest(pack("<i", 5), 42)),
        )
        uniform = (
            xxh64_intdigest(pack("<q", 0), xxh64_intdigest(pack("<Q", doc_hash), 42))
            >> 11
        ) / 2**53
        pmf = (
            math.exp(-rate) * rate**count / math.factorial(count) for count in range(60)
        )
        return next(count for count, cdf in enumerate(accumulate(pmf)) if cdf > uniform)

    sampled_rows = (
        mix_sources(uneven_sources, {"web": 6.2, "books": 3.8}, seed=5)
        .select("doc_id")
        .collect()
    )
    expected = {
        doc_id: sample_copy_count(doc_id, 0.775 if doc_id < 8000 else 2.0)
        for doc_id in range(9900)
    }
    assert Counter(row.doc_id for row in sampled_rows) == Counter(expected)
