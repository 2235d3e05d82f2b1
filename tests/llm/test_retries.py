"""Verify that retrying tasks that fail mid-execution, as after executor loss, does not change results.

The shared Spark session does not retry failed tasks, so these jobs run in a separate process.
"""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor

import pytest
from pyspark import TaskContext

from clinicmart.llm import jobs
from clinicmart.llm.token_files import read_token_files, write_token_files
from clinicmart.session import build_session
from tests.helpers import to_multiset

JOBS = ("source_mixture", "document_shards", "token_counts")


def fail_on_first_attempt(docs):
    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This failure is made up for the test")

    return docs.mapInArrow(inject_failure, docs.schema)


def run_jobs(spark, docs, folder):
    write_token_files(docs, str(folder), sort=False, file_tokens=5_000)
    tokens = read_token_files(spark, str(folder)).selectExpr(
        "doc_id", "start", "crc32(ids)"
    )
    return {
        "token_files": to_multiset(tokens),
        **{
            name: to_multiset(getattr(jobs, name)(spark, {"documents": docs}))
            for name in JOBS
        },
    }


def run_with_and_without_failures(corpus, folder):
    spark = build_session(
        master="local[2,2]", settings={"spark.sql.shuffle.partitions": "2"}
    )
    spark.sparkContext.setLogLevel("OFF")
    try:
        docs = jobs.read_corpus_table(spark, corpus)
        return run_jobs(spark, docs, folder / "calm"), run_jobs(
            spark, fail_on_first_attempt(docs), folder / "hit"
        )
    finally:
        spark.stop()


@pytest.fixture(scope="module")
def results(data_root, tmp_path_factory):
    corpus = data_root / "sf0.001"
    folder = tmp_path_factory.mktemp("retries")
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        return pool.submit(run_with_and_without_failures, corpus, folder).result()


@pytest.mark.parametrize("name", ["token_files", *JOBS])
def test_retried_tasks_produce_same_rows(results, name):
    baseline, retried = results
    assert baseline[name]
    assert retried[name] == baseline[name]
