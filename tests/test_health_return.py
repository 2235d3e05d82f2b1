"""Tests for the annual health return with hand-calculated expected results. All patient data is synthetic."""

import csv
from pathlib import Path

import pytest

from clinicmart import jobs
from clinicmart.functions.dates import Period
from clinicmart.plans.health_return.submission import RETURN_COLUMNS, SUBMISSIONS
from clinicmart.sources.store import Store
from tests.helpers import (
    to_multiset,
    codes,
    crash_on_publish,
    day,
    capture_plans,
    count_shuffled_rows,
    write_tables,
)

YEAR = Period.parse("2023-04-01..2024-03-31")

CODES = codes(
    attended_status=["Seen"],
    hospital=[{"label": "Hub", "mapped": "Open"}],
    activity=[
        {"label": "Coil Kit", "larc_type": "IUS"},
        {"label": "Rod Kit", "larc_type": "Implant"},
    ],
    method_code=[{"label": "IUS", "mapped": "04"}],
    care_rule=[
        {"label": "Swab  ", "mapped": "34"},
        {"rule_previous": "IUD", "mapped": "21"},
        {"mapped": "00"},
    ],
)


def row(unique_id, patient, month_day, activity, **overrides):
    defaults = {
        "source_type": "Outpatient",
        "appointment_status": "Seen",
        "monitoring_contract": "East",
    }
    site_defaults = {"hospital": "Hub", "site_code": "S01"}
    keys = {"unique_id": unique_id, "patient_id": str(patient), "referral_id": patient}
    return {
        **keys,
        "activity_date": day(f"2023-{month_day}"),
        "activity": activity,
        **defaults,
        **site_defaults,
        **overrides,
    }


def prescription(unique_id, patient, month_day, activity="Tablets"):
    return row(unique_id, patient, month_day, activity, source_type="Medication")


def test_collection_links_to_treatment_up_to_14_days_before_or_any_time_after(
    spark, tmp_path
):
    rows = []
    for patient, month_day in enumerate(["06-01", "05-31", "09-13"]):
        rows += [
            row(f"treatment {patient}", patient, month_day, "Telemedicine MA"),
            row(f"collection {patient}", patient, "06-15", "Telemedicine Collection"),
            prescription(f"pack {patient}", patient, "06-15"),
        ]
    rows.append(prescription("orphan", 9, "06-15"))
    links_df = jobs.medication_links(
        spark,
        write_tables(tmp_path, patient_activity=rows, lookup_codes=CODES),
        period=YEAR,
    )
    assert dict(links_df.select("unique_id", "appointment_unique_id").collect()) == {
        "pack 0": "treatment 0",
        "pack 1": "collection 1",
        "pack 2": "treatment 2",
    }


def test_previous_method_is_null_when_previous_prescription_day_has_no_method(
    spark, tmp_path
):
    rows = [
        row("visit", 1, "06-03", "LARC"),
        prescription("first", 1, "06-01", "Rod Kit"),
        prescription("untyped", 1, "06-02"),
        prescription("third a", 1, "06-03", "Rod Kit"),
        prescription("third b", 1, "06-03", "Coil Kit"),
    ]
    source = write_tables(tmp_path, patient_activity=rows, lookup_codes=CODES)
    third_day_df = jobs.medication_episodes(spark, source, period=YEAR).filter(
        "unique_id LIKE 'third%'"
    )
    previous_df = third_day_df.select(
        "previous_date", "previous_method", "method_status"
    )
    assert to_multiset(previous_df) == to_multiset([(day("2023-06-02"), None, "1")] * 2)


@pytest.fixture(scope="module")
def small_year(spark, tmp_path_factory):
    rows = [
        row(
            "removal",
            1,
            "06-01",
            "LARC",
            procedure_performed="IUD/IUS Removal",
            sex="Male",
        ),
        prescription("coil", 1, "06-01", "Coil Kit"),
        row("before the year", 2, "01-01", "Swab"),
        row("swab", 2, "06-01", "SWAB", sex="Male"),
        row("second swab", 2, "06-01", "Swab", sex="Male"),
        row("no contract", 3, "06-01", "Swab", monitoring_contract=None),
        row("unlisted site", 4, "06-01", "Swab", hospital="Elsewhere"),
        row("not reportable", 5, "06-01", "Consent"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("year"), patient_activity=rows, lookup_codes=CODES
    )


def test_return_is_published_as_view(spark, small_year):
    jobs.health_activity_return(
        spark, small_year, period=YEAR, organisation="AB1", view="last_year"
    )
    select_list = "organisation_id, patient_id, gender, initial_contact, method_status, main_method, care_activity_1"
    assert len(spark.table("last_year").columns) == 25
    assert to_multiset(
        spark.sql(f"SELECT {select_list} FROM last_year")
    ) == to_multiset(
        [("AB1", "1", "X", "N", "2", "04", "21"), ("AB1", "2", "1", "N", "", "", "34")]
    )


def test_export_writes_standard_csv_and_overwrites_previous_export(
    spark, small_year, tmp_path
):
    for organisation in ("OLD", "NEW"):
        jobs.return_submission_export(
            spark, small_year, period=YEAR, organisation=organisation, output=tmp_path
        )
    (export_dir,) = Store(spark, tmp_path).table("health_return").folders()
    records = [
        record
        for path in Path(export_dir).glob("*.csv")
        for record in csv.DictReader(path.read_text().splitlines())
    ]
    assert [tuple(record) for record in records] == [RETURN_COLUMNS] * 2
    assert {
        (
            record["organisation_id"],
            record["attendance_date"],
            record["consultation_medium"],
        )
        for record in records
    } == {("NEW", "2023-06-01", "01")}


def test_saved_return_persists_across_sessions_and_failed_rebuild(
    spark, small_year, tmp_path
):
    def publish(organisation):
        parameters = {
            "period": YEAR,
            "organisation": organisation,
            "view": "lasting",
            "output": tmp_path / "a b",
        }
        jobs.health_activity_return(spark.newSession(), small_year, **parameters)

    publish("OLD")
    with crash_on_publish(SUBMISSIONS):
        publish("NEW")
    published_df = spark.newSession().table("lasting")
    assert tuple(published_df.columns) == RETURN_COLUMNS
    assert [row.organisation_id for row in published_df.collect()] == ["OLD", "OLD"]


def test_resubmission_lists_only_rows_changed_by_patches(spark, tmp_path):
    lookup_codes = codes(
        attended_status=["Seen"],
        hospital=[
            {"label": name, "mapped": "Open"} for name in ("Hub", "Moved", "Shut")
        ],
        care_rule=[{"mapped": "34"}],
        site_patch=[
            {"label": "Moved", "mapped": "S02"},
            {"label": "Shut", "mapped": "S99"},
        ],
        gp_patch=[{"label": "same", "mapped": "G1"}],
        closed_clinic=["S99"],
    )
    rows = [
        row("same", 1, "06-01", "Swab"),
        row("recoded", 2, "06-01", "Swab", hospital="Moved"),
        row("brought in", 3, "06-01", "Swab", hospital="Moved", site_code=None),
        row("taken out", 4, "06-01", "Swab", hospital="Shut"),
    ]
    source = write_tables(tmp_path, patient_activity=rows, lookup_codes=lookup_codes)
    output = tmp_path / "out"
    changes_df = jobs.return_resubmission(
        spark, source, period=YEAR, view="resubmitted", output=output
    )
    assert changes_df.columns == ["change_type", *RETURN_COLUMNS]
    assert to_multiset(
        changes_df.select("change_type", "patient_id", "clinic_id")
    ) == to_multiset(
        [
            ("withdrawn", "2", "S01"),
            ("added", "2", "S02"),
            ("added", "3", "S02"),
            ("withdrawn", "4", "S01"),
        ]
    )
    original_df = Store(spark, output).table(SUBMISSIONS).read("1")
    resubmitted_df = spark.newSession().table("resubmitted")
    assert [
        sorted(row.patient_id for row in df.collect())
        for df in (original_df, resubmitted_df)
    ] == [[*"124"], [*"123"]]


def device(unique_id, patient, activity_id, procedure, pricing=None, **overrides):
    defaults = {
        "procedure_performed": procedure,
        "pricing_activity": pricing,
        "appointment_outcome": "Done",
    }
    return row(
        unique_id,
        patient,
        "06-01",
        "LARC",
        activity_id=activity_id,
        **(defaults | overrides),
    )


@pytest.fixture(scope="module")
def device_day(spark, tmp_path_factory):
    rows = [
        device("crossed a", 1, 1, "IUD/IUS Insertion", "IUD Removal"),
        *[device("crossed b", 1, 1, "IUD/IUS REMOVAL ", "Fitting Only - IUS")] * 2,
        device("removal", 2, 2, "IUD/IUS Removal", "IUS Removal"),
        device("unpriced", 3, 3, "IUD/IUS Removal"),
        device(
            "unfinished",
            3,
            4,
            "Implant Insertion",
            appointment_outcome="Rebook Required",
        ),
        device("no outcome", 3, 5, "Implant Insertion", appointment_outcome=None),
        device(
            "nobody a",
            4,
            6,
            "Implant Insertion",
            "Fitting Only - Implant",
            patient_id=None,
        ),
        device("nobody b", 4, 7, "Implant Removal", "IUD Removal", patient_id=None),
        device("tangled", 5, 8, "Implant Insertion", "Implant Removal"),
        device("twice a", 6, None, "Implant Insertion", "Fitting Only"),
        device("twice b", 6, None, "Implant Insertion", "Fitting Only - Implant"),
        device("twice c", 6, None, "Implant Insertion"),
    ]
    lookup_codes = codes(
        attended_status=["Seen"],
        hospital=[{"label": "Hub", "mapped": "Open"}],
        method_code=[{"label": "IUS", "mapped": "04"}],
        care_rule=[
            {"rule_procedure": "implant r%"},
            {"rule_procedure": "Implant%", "rule_current": "<null>", "mapped": "77"},
        ],
        excluded_patient=["2"],
    )
    return write_tables(
        tmp_path_factory.mktemp("devices"),
        patient_activity=rows,
        lookup_codes=lookup_codes,
    )


def test_device_derivation_handles_swapped_missing_and_duplicate_pricing(
    spark, device_day
):
    expected_episodes = [
        ("crossed b", "iud/ius", "iud/ius", "ius", "iud", "2", "01"),
        ("removal", None, "iud/ius", None, "ius", None, "20"),
        ("unpriced", None, "iud/ius", None, None, None, "00"),
        ("nobody a", "implant", None, None, None, "1", "01"),
        ("nobody b", None, "implant", None, None, None, "19"),
        ("twice a", "implant", None, None, None, "1", "01"),
        ("twice a", "implant", None, "implant", None, "1", "01"),
    ]
    inconsistent_pair = ("tangled", "implant", None, "implant removal", "implant")
    assert to_multiset(
        jobs.procedure_episodes(spark, device_day, period=YEAR)
    ) == to_multiset(expected_episodes)
    assert to_multiset(
        jobs.procedure_pairs(spark, device_day, period=YEAR)
    ) == to_multiset([inconsistent_pair, *(row[:5] for row in expected_episodes)])


def test_care_coding_uses_first_matching_rule_and_falls_back_to_procedure_on_null_code(
    spark, device_day
):
    assert to_multiset(
        jobs.return_care_coding(spark, device_day, period=YEAR)
    ) == to_multiset(
        [
            ("crossed a", None, None, None),
            ("crossed b", "2", "04", "01"),
            ("removal", None, None, "20"),
            ("unpriced", None, None, "00"),
            ("nobody b", None, None, "19"),
            *((unique_id, "1", None, "77") for unique_id in ("nobody a", "twice a")),
            *(
                (unique_id, None, None, "77")
                for unique_id in (
                    "unfinished",
                    "no outcome",
                    "tangled",
                    "twice b",
                    "twice c",
                )
            ),
        ]
    )
    coverage_df = jobs.care_rule_coverage(spark, device_day)
    assert to_multiset(coverage_df) == to_multiset(
        [(4, None, 1, 1), (5, "77", 8, 7), (None, None, 4, 4)]
    )


def test_exclusion_audit_assigns_one_reason_per_row(spark, device_day):
    audit_df = jobs.return_exclusion_audit(spark, device_day, period=YEAR).select(
        "reason", "activities"
    )
    assert dict(audit_df.collect()) == {
        "uncoded": 1,
        "not_reportable": 1,
        "patient": 3,
        "included": 7,
    }


def test_excluded_contacts_are_not_shuffled(strained_spark, tmp_path):
    rows = [
        row(str(n), 1, "06-01", "Swab", monitoring_contract=None if n else "East")
        for n in range(500)
    ]
    source = write_tables(tmp_path, patient_activity=rows, lookup_codes=CODES)
    result_df = jobs.health_activity_return(strained_spark, source, period=YEAR)
    assert len(result_df.collect()) == 1
    assert count_shuffled_rows(result_df) < 20


def test_full_return_uses_at_most_14_shuffles(spark, sample_tables):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    _, plans = capture_plans(
        lambda: jobs.health_activity_return(session, sample_tables)
    )
    assert "".join(plans).count("Exchange hashpartitioning") <= 14
