"""The leaver feed delivers each eligible leaver exactly once."""

import pytest

from clinicmart import jobs
from clinicmart.functions.dates import Period
from clinicmart.plans.workforce.leavers import FEED, LEDGER
from clinicmart.sources import sizing
from clinicmart.sources.store import Store
from tests.helpers import (
    assert_matches_spec,
    at,
    to_multiset,
    crash_on_publish,
    day,
    write_tables,
)

TERMINATION_DATES = {
    "yesterday": "2025-09-30",
    "today": "2025-10-01",
    "in a week": "2025-10-08",
    "just after": "2025-10-08 00:00:01",
    "unmanaged": "2025-10-02",
}


@pytest.fixture
def source(spark, tmp_path):
    records = []
    for employee_id, (name, termination_date) in enumerate(TERMINATION_DATES.items()):
        templates = [
            {
                "record_type": "status",
                "status_name": "Terminated",
                "effective_start": at(termination_date),
            },
            {"record_type": "assignment", "is_primary": True},
            {
                "record_type": "manager",
                "effective_end": at("2025-01-01") if name == "unmanaged" else None,
            },
        ]
        records += [
            {"employee_id": employee_id, "effective_start": at("2020-01-01"), **record}
            for record in templates
        ]
    return write_tables(
        tmp_path,
        employees=[
            {"employee_id": index, "first_name": name}
            for index, name in enumerate(TERMINATION_DATES)
        ],
        employee_records=[
            {"record_id": index, **record} for index, record in enumerate(records)
        ],
    )


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "out")


@pytest.fixture
def run(spark, source, store):
    def run_delivery(date, time="06:00", redeliver=False):
        parameters = {
            "as_of": day(date),
            "run_time": at(f"{date} {time}"),
            "redeliver": redeliver,
        }
        delivery = jobs.leaver_nightly_delivery(
            spark, source, output=store.root, **parameters
        )
        return sorted(row.first_name for row in delivery.collect())

    return run_delivery


def test_each_leaver_is_delivered_exactly_once(run, store):
    assert run("2025-10-01") == ["in a week", "today"]
    assert run("2025-10-01") == run("2025-10-01", "18:00") == []
    assert run("2025-10-02") == ["just after"]
    timestamps = {row.created_at for row in store.table(LEDGER).read().collect()}
    assert timestamps == {at("2025-10-01 06:00"), at("2025-10-02 06:00")}


def test_next_run_recovers_interrupted_delivery(run, store):
    with crash_on_publish(FEED):
        run("2025-10-01")
    with pytest.raises(ValueError, match="not been delivered"):
        run("2025-10-01", redeliver=True)
    assert (
        run("2025-10-02")
        == run("2025-10-01", redeliver=True)
        == ["in a week", "just after", "today"]
    )
    assert run("2025-10-02") == run("2025-10-01") == run("2025-10-03") == []
    ledger = store.table(LEDGER).read()
    assert ledger.count() == 3
    assert to_multiset(store.table(FEED).read()) == to_multiset(
        ledger.drop("employee_id", "created_at")
    )


def test_feed_skips_leavers_in_backfilled_ledger(spark, source, run, store):
    jobs.leaver_ledger_backfill(
        spark, source, period=Period.parse("2025-01-01..2025-09-30"), output=store.root
    )
    assert run("2025-10-01") == ["in a week"]


@pytest.mark.parametrize("direction", [1, -1])
def test_split_backfills_match_single_backfill_in_either_order(
    spark, awkward_tables, tmp_path, direction
):
    for period in ("2024-01-01..2025-06-20", "2025-06-21..2025-10-01")[::direction]:
        ledger = jobs.leaver_ledger_backfill(
            spark, awkward_tables, period=Period.parse(period), output=tmp_path
        )
    assert_matches_spec(ledger, awkward_tables, "leaver_ledger_backfill")


def test_earlier_backfill_backdates_reported_on(spark, source, store):
    for period in ("2025-09-28..2025-10-01", "2025-09-01..2025-09-27"):
        ledger = jobs.leaver_ledger_backfill(
            spark, source, period=Period.parse(period), output=store.root
        )
    assert [str(row.reported_on) for row in sorted(ledger.collect())] == [
        "2025-09-23",
        "2025-09-24",
        "2025-10-01",
    ]


def test_prefiltering_large_tables_to_leavers_gives_same_ledger(
    spark, sample_tables, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 4_000)
    assert_matches_spec(
        jobs.leaver_feed(spark, sample_tables), sample_tables, "leaver_feed"
    )
