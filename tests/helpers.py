"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from functools import cache
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clinicmart.operators.hot_keys import HOT_KEY_SETTING
from clinicmart.sources.schemas import SCHEMAS
from clinicmart.sources.store import PublishedTable
from clinicmart.specs import build_spec_sql

day = date.fromisoformat
at = datetime.fromisoformat


def create_stress_session(spark):
    """Create a session with a low hot key threshold, no auto-broadcast, and a time zone where DST skips midnight."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_SETTING, "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    return session


@cache
def _arrow_schema(schema):
    return to_arrow_schema(StructType.fromDDL(schema))


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples via Arrow, so that no Python worker is needed."""
    columns = _arrow_schema(schema).names
    table = pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], _arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def write_rows(path, table_name, rows):
    """Write dicts to a Parquet file with a warehouse table's schema; omitted columns are null."""
    schema = _arrow_schema(SCHEMAS[table_name])
    assert all(set(row) <= set(schema.names) for row in rows)
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder, **tables):
    """Write every warehouse table; omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables
    return folder


def codes(**code_lists):
    """Build lookup code rows from labels or column dicts, with sequential ids from 1 in input order."""
    rows = [
        {"list_name": name, **(entry if isinstance(entry, dict) else {"label": entry})}
        for name, entries in code_lists.items()
        for entry in entries
    ]
    return [{"code_id": code_id, **row} for code_id, row in enumerate(rows, 1)]


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset of tuples, rounding floats to nine decimal places."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def run_duckdb_query(folder, sql):
    """Run SQL on a warehouse folder in DuckDB."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection.sql(sql)


def assert_matches_spec(result_df, folder, spec_name):
    expected = run_duckdb_query(folder, build_spec_sql(spec_name))
    assert result_df.columns == list(expected.columns)
    assert to_multiset(result_df) == to_multiset(expected.fetchall())


def get_executed_plan(df):
    """Return a DataFrame's physical plan as a string, reflecting execution so far."""
    return df._jdf.queryExecution().executedPlan().toString()


def capture_plans(job):
    """Run a job and return its result and physical plans: one per DataFrame written, then the result's plan."""
    plans = []
    original_init = DataFrameWriter.__init__

    def record_plan_and_init(writer, df):
        plans.append(get_executed_plan(df))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", record_plan_and_init):
        result = job()
    return result, [*plans, get_executed_plan(result)]


def sum_plan_metric(df, metric, node_name=""):
    """Sum a metric over a collected DataFrame's plan nodes whose name contains ``node_name`` (all by default)."""

    def sum_subtree(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        is_match = (
            node_name in node.nodeName()
            and node.nodeName() != "ReusedExchange"
            and node.metrics().contains(metric)
        )
        node_value = node.metrics().apply(metric).value() if is_match else 0
        return node_value + sum(
            sum_subtree(node.children().apply(index))
            for index in range(node.children().size())
        )

    return sum_subtree(df._jdf.queryExecution().executedPlan())


def count_shuffled_rows(df):
    """Return the number of shuffle records written when a DataFrame was collected."""
    return sum_plan_metric(df, "shuffleRecordsWritten")


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def crash_on_publish(table_name, *, afterwards=False):
    """Inject a crash just before or just after publishing to a table, and assert that the enclosed job fails."""
    original_publish = PublishedTable.publish

    def publish_or_crash(table, *args):
        is_target = table.path.endswith(f"/{table_name}")
        if afterwards or not is_target:
            original_publish(table, *args)
        if is_target:
            raise SimulatedCrash("planned crash")

    with patch.object(PublishedTable, "publish", publish_or_crash), pytest.raises(
        Exception, match="planned crash"
    ):
        yield
