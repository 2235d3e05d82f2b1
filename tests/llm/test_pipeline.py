from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from clinicmart.sources import sizing
from clinicmart.sources.scratch import Snapshot, snapshot
from tests.helpers import to_multiset, count_shuffled_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, read_rows

CLEAN = range(100, 300)
JUNK = range(300, 340)
LEAKED = 400


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write edge-case rows, clean texts, low-quality texts detectable only via labels, and a benchmark-contaminated text."""
    rows = make_edge_case_rows()
    rows += [
        (doc_id, generate_text(doc_id), "en", "web" if doc_id % 10 else "books")
        for doc_id in CLEAN
    ]
    rows += [
        (doc_id, generate_text(doc_id).replace(" ", "### "), "en", "web")
        for doc_id in JUNK
    ]
    rows += [
        (
            LEAKED,
            f"{generate_text(LEAKED, 20_000)} {generate_text(-7, 30)}",
            "en",
            "web",
        ),
        (401, generate_text(401, 20_000), "en", "web"),
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id in CLEAN)}
        for doc_id in [*CLEAN, *JUNK[:30]]
    ]
    pq.write_table(pa.Table.from_pylist(labels), corpus_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [generate_text(-7, 30)]}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def run_stages(spark, docs, corpus):
    return [
        docs := snapshot(stage(spark, docs, corpus))
        for _, stage in corpus_pipeline.STAGES
    ]


@pytest.fixture(scope="module")
def stages(spark, corpus):
    return run_stages(spark, spark.read.parquet(f"{corpus}/documents.parquet"), corpus)


def test_each_stage_processes_previous_stage_output(spark, corpus, stages, library_ids):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    *filtered_dfs, mixed_df, tokenized_df = stages
    assert all(stage_df.dtypes == docs.dtypes for stage_df in [*filtered_dfs, mixed_df])

    high_quality_ids, deduplicated_ids, decontaminated_ids = (
        Counter(row.doc_id for row in stage_df.select("doc_id").collect())
        for stage_df in filtered_dfs
    )
    assert decontaminated_ids == Counter([*CLEAN, 401, 1, 3, 3, 10, None])
    assert deduplicated_ids - decontaminated_ids == Counter([LEAKED])
    assert high_quality_ids - deduplicated_ids == Counter([1, 2])

    sampled_rows = mixed_df.collect()
    assert set(sampled_rows) < set(filtered_dfs[-1].collect()) and len(
        set(sampled_rows)
    ) < len(sampled_rows)
    expected = to_multiset(
        (row.doc_id, len(library_ids(row.text)) + 1) for row in sampled_rows
    )
    assert to_multiset(tokenized_df.select("doc_id", "n_tokens")) == expected
    expected_order = (
        corpus_pipeline.mix(spark, filtered_dfs[-1], corpus).select("doc_id").collect()
    )
    assert tokenized_df.orderBy("start").select("doc_id").collect() == expected_order


def test_run_with_different_partitioning_preserves_order_limits_shuffles_and_cleans_up(
    spark, corpus, stages, scratch, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "7")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffle_stats, original_take = [], Snapshot.take

    def record_stats_and_snapshot(df, *args, **kwargs):
        if "text" in df.columns:
            shuffle_stats.append((len(df.collect()), count_shuffled_rows(df)))
        return original_take(df, *args, **kwargs)

    monkeypatch.setattr(Snapshot, "take", record_stats_and_snapshot)
    assert to_multiset(
        corpus_pipeline.run(session, corpus, output=tmp_path)
    ) == to_multiset(stages[-1])
    assert list(tmp_path.glob("tokens/*/ids/*.s8b"))
    assert scratch.held() == 0

    # Each filter stage shuffles only the dropped rows and their keys, plus a small overhead.
    *filter_stats, (n_sampled, n_mix_shuffled) = shuffle_stats
    row_counts = [
        len(read_rows(corpus, "documents")),
        *(n_output for n_output, _ in filter_stats),
    ]
    assert all(
        n_shuffled <= 2 * (n_input - n_output) + 12
        for n_input, (n_output, n_shuffled) in zip(row_counts, filter_stats)
    )
    assert n_mix_shuffled <= row_counts[-1] + n_sampled + 12


def test_every_stage_handles_empty_input(spark, corpus, no_documents):
    assert all(
        stage_df.isEmpty() for stage_df in run_stages(spark, no_documents, corpus)
    )
