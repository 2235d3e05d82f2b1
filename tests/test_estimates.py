"""Tests that sketch estimates stay within their stated error bounds."""

import math
from collections import Counter

import pytest

from clinicmart import jobs
from clinicmart.plans.activity.profiling import JOIN_COLUMNS
from clinicmart.sources.store import Store
from clinicmart.specs import build_spec_sql
from tests.helpers import create_df, run_duckdb_query


@pytest.fixture(params=["sample_tables", "awkward_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_patients_are_within_error_bounds(spark, tables, tmp_path):
    exact_sql = """
        SELECT lower(rtrim(hospital)) AS site, date_trunc('month', activity_date)::DATE AS month,
            count(DISTINCT lower(rtrim(patient_id)))
        FROM patient_activity
        WHERE lower(rtrim(attended_flag)) = 'y' AND patient_id IS NOT NULL AND site IS NOT NULL AND month IS NOT NULL
        GROUP BY ROLLUP (site, month) HAVING count(*) > 0
    """
    exact_counts = {
        row[:2]: row[2] for row in run_duckdb_query(tables, exact_sql).fetchall()
    }
    estimates = {
        row[:2]: row[2]
        for row in jobs.approx_distinct_patients(
            spark, tables, output=tmp_path
        ).collect()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.03, abs=1)
    sketches_df = Store(spark, tmp_path).table("patient_sketches").read()
    assert sketches_df.count() == sum(month is not None for _, month in exact_counts)


def test_approx_gestation_percentiles_are_within_error_bounds(spark, tables):
    exact_sql = f"""
        SELECT year(activity_date), lower(rtrim(intervention_type)), list(gestation_days ORDER BY gestation_days)
        FROM patient_activity
        LEFT JOIN ({build_spec_sql("list_entries")}) ON list_name = 'activity' AND folded = lower(rtrim(activity))
        WHERE lower(rtrim(treatment_flag)) = 'y' AND lower(rtrim(service_name)) = 'top' AND gestation_days IS NOT NULL
        GROUP BY ALL
    """
    values_by_group = {
        row[:2]: row[2] for row in run_duckdb_query(tables, exact_sql).fetchall()
    }
    for row in jobs.approx_gestation_percentiles(spark, tables).collect():
        values = values_by_group.pop(row[:2])
        assert row.treatments == len(values)
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            min_rank = math.floor((quantile - 0.01) * len(values))
            max_rank = math.ceil((quantile + 0.01) * len(values))
            assert estimate in values[max(min_rank - 1, 0) : max_rank]
    assert not values_by_group


def assert_finds_heavy_hitters(result, column, values):
    exact_counts = Counter(
        value.lower().rstrip(" ") for value in values if value is not None
    )
    estimates = {
        row.key_value: row.estimated_rows for row in result if row.column_name == column
    }
    assert {
        value for value, count in exact_counts.items() if count >= 0.01 * len(values)
    } <= set(estimates)
    for value, estimate in estimates.items():
        assert exact_counts[value] >= 0.005 * len(values)
        assert abs(estimate - exact_counts[value]) <= 0.001 * len(values)


def test_finds_heavy_hitters_in_join_columns(spark, tables):
    result = jobs.approx_heavy_keys(spark, tables).collect()
    for column in JOIN_COLUMNS:
        values = [
            value
            for (value,) in run_duckdb_query(
                tables, f"SELECT {column} FROM patient_activity"
            ).fetchall()
        ]
        assert_finds_heavy_hitters(result, column, values)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    values = (
        [f"heavy {n}" for n in range(20) for _ in range(1000)]
        + ["light"] * 499
        + [None] * 9000
    )
    values += [f"rare {n}" for n in range(100_000 - len(values))]
    activity_df = create_df(
        spark, "patient_id string", [(value,) for value in values]
    ).repartition(7)
    result = jobs.approx_heavy_keys(
        spark, {"patient_activity": activity_df}, columns=("patient_id",)
    ).collect()
    assert_finds_heavy_hitters(result, "patient_id", values)
