"""Test that every job with an exact result matches its reference SQL and has a scalable query plan.

The jobs run on the sample tables, edge-case tables with hot keys, and empty tables.
"""

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from clinicmart import jobs
from clinicmart.operators.hot_keys import HOT_KEY_SETTING
from clinicmart.specs import has_spec, build_spec_sql
from tests.helpers import (
    assert_matches_spec,
    get_executed_plan,
    run_duckdb_query,
    create_stress_session,
)

EXACT_JOBS = [name for name in jobs.__all__ if has_spec(name)]
UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython")


def assert_plan_is_scalable(df):
    plan = get_executed_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def check_job(session, folder, name):
    result_df = getattr(jobs, name)(session, folder)
    assert_plan_is_scalable(result_df)
    assert_matches_spec(result_df, folder, name)


@pytest.fixture(scope="module")
def checked_writes():
    """Apply the same plan scalability check used for job results to intermediate writes in stress sessions."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        if df.sparkSession.conf.get(HOT_KEY_SETTING, None):
            assert_plan_is_scalable(df)
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", init_with_plan_check):
        yield


@pytest.fixture(scope="module")
def checks(request, spark, checked_writes):
    """Yield futures for the selected checks, run concurrently because one small job leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for case in selected_cases:
        tables, name = case["tables"], case["name"]
        session = (
            create_stress_session(spark)
            if tables == "awkward_tables"
            else spark.newSession()
        )
        futures[tables, name] = pool.submit(
            check_job, session, request.getfixturevalue(tables), name
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_JOBS)
@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
def test_job_matches_reference_sql(checks, tables, name):
    checks[tables, name].result()


def test_every_spec_returns_rows_on_edge_case_tables(awkward_tables):
    assert [
        name
        for name in EXACT_JOBS
        if not run_duckdb_query(awkward_tables, build_spec_sql(name)).fetchall()
    ] == []
