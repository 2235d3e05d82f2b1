"""Activity report tests with hand-computed expected results. All patient data is synthetic."""

import pytest

from clinicmart import jobs
from tests.helpers import at, to_multiset, codes, day, write_tables


def row(unique_id, date=None, **overrides):
    return {
        "unique_id": unique_id,
        "activity_date": date and day(f"2025-{date}"),
        "attended_flag": "y ",
        **overrides,
    }


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given activity rows, with the first row duplicated."""
    return lambda job, rows, **tables: job(
        spark, write_tables(tmp_path, patient_activity=[rows[0], *rows], **tables)
    )


def test_main_hospital_per_area_is_chosen_by_row_count_then_recency(run):
    def make_treatment(unique_id, date, patient_id, postcode, hospital):
        return row(
            unique_id,
            date,
            treatment_flag="Y",
            patient_id=patient_id,
            postcode=postcode,
            hospital=hospital,
        )

    areas = [
        {"label": "Q1 1A", "local_authority": "North"},
        {"label": "Q2", "local_authority": " "},
    ]
    rows = [
        make_treatment("a", "01-01", "P", "q11a", "Alpha"),
        make_treatment("b", "01-02", "p ", " Q 11A", "Beta "),
        make_treatment("c", "01-03", None, "Q11A", None),
        make_treatment("d", None, "R", "Q2", None),
        make_treatment("e", None, "S", None, None),
    ]
    result = run(jobs.activity_by_area, rows, lookup_codes=codes(postcode=areas))
    assert to_multiset(result) == to_multiset(
        [("North", 3, 1, "beta"), ("X99999999", 2, 2, None)]
    )


def test_new_episode_starts_only_when_gap_exceeds_twenty_days(run):
    rows = [
        row("a", "01-01", patient_id="P", referral_id=1, total_fee=5),
        row("b", "01-21", patient_id="p ", referral_id=2, total_fee=2),
        row("missed", "02-01", patient_id="P", attended_flag="N"),
        row("c", "02-11", patient_id="P"),
        row("nobody", "02-11"),
    ]
    assert to_multiset(run(jobs.care_episodes, rows)) == to_multiset(
        [
            ("p", 1, day("2025-01-01"), day("2025-01-21"), 2, 2, 7),
            ("p", 2, day("2025-02-11"), day("2025-02-11"), 1, 0, None),
        ]
    )


def test_rollup_level_distinguishes_subtotals_from_null_groups(run):
    rows = [
        row(
            "a",
            "01-31",
            chargeable_flag="Y",
            commissioner="East",
            eligibility_contract="K",
            fee=3,
        ),
        row("b", None, chargeable_flag="Y", commissioner="EAST ", fee=4),
        row("free", "01-31", commissioner="East", fee=100),
    ]
    assert to_multiset(
        run(jobs.contract_income_rollup, rows).drop("mff", "total_fee")
    ) == to_multiset(
        [
            (0, "east", "k", day("2025-01-01"), 1, 3),
            (0, "east", None, None, 1, 4),
            (1, "east", "k", None, 1, 3),
            (1, "east", None, None, 1, 4),
            (2, "east", None, None, 2, 7),
            (3, None, None, None, 2, 7),
        ]
    )


def test_income_uses_latest_extract_even_when_invoice_is_null(run):
    extracts = [
        ("a", "1-1", "old"),
        ("a", "1-1", "007"),
        ("b", "1-2", "007"),
        ("b", None, "007"),
        ("A", "1-3", "007"),
    ]
    source_rows = [
        {
            "extract_id": extract_id,
            "unique_id": unique_id,
            "invoice_id": invoice_id,
            "cost_centre": cost_centre,
        }
        for extract_id, (unique_id, invoice_id, cost_centre) in enumerate(extracts)
    ]
    result = run(
        jobs.cost_centre_income,
        [row("a", total_fee=5), row("b", total_fee=9)],
        source_activity=source_rows,
    )
    assert to_multiset(result) == to_multiset([(None, "007", 2, 1, 5)])


def test_duplicate_candidates_require_valid_dob_postcode_and_patient_id(run):
    def make_activity(unique_id, patient_id, date, dob="1990-01-01", postcode="q1 1a"):
        return row(
            unique_id, date, patient_id=patient_id, dob=day(dob), postcode=postcode
        )

    rows = [
        make_activity("a", "A", "01-01"),
        make_activity("b", "B", "01-02", postcode="Q11A"),
        make_activity("placeholder", "600000000", "01-03"),
        *(
            make_activity(f"unborn {patient_id}", patient_id, "01-01", dob="1900-01-01")
            for patient_id in "CD"
        ),
        *(
            make_activity(
                f"homeless {patient_id}", patient_id, "01-01", postcode="none"
            )
            for patient_id in "EF"
        ),
    ]
    result = run(jobs.duplicate_patient_candidates, rows)
    assert to_multiset(result) == to_multiset(
        (day("1990-01-01"), "Q11A", patient_id, 2, "b") for patient_id in "ab"
    )


def test_first_and_latest_rows_break_ties_by_date_and_id(run):
    earlier_load = {"loaded_at": at("2025-02-01")}
    later_load = {"loaded_at": at("2025-02-02")}
    rows = [
        row("b", "01-01", patient_id="P", **later_load),
        row("a", "01-01", patient_id="p ", **later_load),
        row("d", None, **later_load),
        row("c", "01-09", **earlier_load),
    ]
    assert dict(
        run(jobs.initial_contacts, rows).select("patient_id", "unique_id").collect()
    ) == {"p": "a", None: "d"}
    preview_df = run(jobs.latest_activity_preview, rows).select(
        "row_position", "unique_id"
    )
    assert to_multiset(preview_df) == to_multiset(enumerate("abdc", 1))


def test_pathway_keeps_repeated_activities_but_drops_duplicate_rows(run):
    steps = [
        ("01-02", "Scan"),
        ("01-02", "advice "),
        ("01-01", "SCAN"),
        (None, "undated"),
        ("01-03", None),
    ]
    rows = [
        row(f"{referral_id} {index}", date, referral_id=referral_id, activity=activity)
        for referral_id, referral_steps in (
            (1, steps),
            (2, steps),
            (3, steps[:1]),
            (None, steps),
        )
        for index, (date, activity) in enumerate(referral_steps)
    ]
    expected = [
        (1, "scan > advice > scan", 3, 2),
        (2, "scan > advice > scan", 3, 2),
        (3, "scan", 1, 1),
    ]
    assert to_multiset(run(jobs.referral_pathways, rows)) == to_multiset(expected)


def test_wait_time_ends_at_first_treatment_on_or_after_referral(run):
    treatments = [
        (0, "01-10"),
        (1, "01-12"),
        (1, "01-30"),
        (2, "01-15"),
        (3, "01-20"),
        (4, "01-09"),
    ]
    rows = [
        row(date, date, referral_id=referral_id, treatment_flag="Y")
        for referral_id, date in treatments
    ]
    result = run(
        jobs.referral_to_treatment_waits,
        [*rows, row("talk", "01-10", referral_id=4, activity="TALK")],
        referrals=[
            {"referral_id": referral_id, "referred_at": at("2025-01-10 18:00")}
            for referral_id in range(6)
        ],
        lookup_codes=codes(
            activity=[{"label": "Talk", "activity_group": "Consultation"}]
        ),
    )
    assert to_multiset(result) == to_multiset(
        [(None, day("2025-01-01"), 6, 1, 4, 2, 10)]
    )


def test_site_variants_rank_by_volume_then_recency_then_code(run):
    variants = [
        ("01-01", "s1"),
        (None, "S1 "),
        ("01-09", "S2"),
        ("01-05", "S3"),
        ("01-05", None),
    ]
    rows = [
        row(str(code), date, hospital="Hub", hospital_type="Clinic", site_code=code)
        for date, code in variants
    ]
    rows += [
        row("other", hospital="Hub", hospital_type="OTHER"),
        row("untyped", hospital="Hub"),
    ]
    result = run(jobs.site_code_audit, rows).select(
        "site_code", "volume", "variant_rank"
    )
    assert to_multiset(result) == to_multiset(
        [("S1 ", 3, 1), ("S2", 1, 2), (None, 1, 3), ("S3", 1, 4)]
    )


def test_reports_values_missing_from_corresponding_lookup_list(run):
    rows = [
        row("a", "01-05", hospital="HUB ", activity="Hub", postcode="q11a"),
        row("b", "01-01", activity="hub"),
    ]
    result = run(
        jobs.unlisted_activity_values,
        rows,
        lookup_codes=codes(hospital=["Hub"], postcode=["Q1 1A"]),
    )
    assert to_multiset(result) == to_multiset(
        [("activity", "hub", 3, day("2025-01-01"), day("2025-01-05"))]
    )
