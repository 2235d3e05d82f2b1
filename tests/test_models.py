"""Tests for model accuracy on held-out data, label leakage and handling of degenerate input."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, upper, when, xxhash64

from clinicmart import jobs
from clinicmart.sources.schemas import SCHEMAS
from clinicmart.sources.warehouse import Warehouse
from tests.helpers import at, to_multiset, codes, day, write_tables


@pytest.fixture(scope="module")
def large_tables(data_root):
    return data_root / "sf0.1"


def override_table_values(spark, folder, table, condition, **values):
    tables = {name: Warehouse(spark, folder).table(name) for name in SCHEMAS}
    overrides = {
        name: when(condition, value).otherwise(col(name))
        for name, value in values.items()
    }
    return tables | {table: tables[table].withColumns(overrides)}


@pytest.mark.parametrize(
    "name",
    [
        "missed_appointment_risk",
        "request_team_routing",
        "weekly_demand_forecast",
        "fuzzy_patient_linkage",
    ],
)
def test_empty_input_returns_no_predictions(spark, empty_tables, name):
    assert getattr(jobs, name)(spark, empty_tables).collect() == []


def test_risk_meets_auc_and_calibration_targets_on_held_out_bookings(
    spark, large_tables, tmp_path
):
    rows = jobs.missed_appointment_risk(spark, large_tables, output=tmp_path).collect()
    positives, negatives = (
        np.array([row.risk for row in rows if row.missed == label]) for label in (1, 0)
    )
    assert (positives[:, None] > negatives).mean() >= 0.7
    assert np.concatenate([positives, negatives]).mean() == pytest.approx(
        len(positives) / (len(positives) + len(negatives)), abs=0.02
    )
    assert (tmp_path / "missed_appointment_model" / "000001" / "metadata").is_dir()


def test_risk_has_no_label_leakage_from_scored_bookings(spark, awkward_tables):
    masked_tables = override_table_values(
        spark,
        awkward_tables,
        "bookings",
        col("appointment_at") >= "2025-04-01",
        status_code=None,
        outcome_code=None,
    )
    risks = dict(
        jobs.missed_appointment_risk(spark, awkward_tables).drop("missed").collect()
    )
    masked_risks = dict(
        jobs.missed_appointment_risk(spark, masked_tables).drop("missed").collect()
    )
    assert all(0 <= risk <= 1 for risk in risks.values())
    assert len(set(risks.values())) > 1
    assert masked_risks == pytest.approx(risks, abs=1e-9)


def test_risk_is_constant_without_positive_labels(spark, tmp_path):
    bookings = [
        {
            "booking_id": n,
            "status_code": 1,
            "created_at": at("2025-01-01"),
            "appointment_at": at(f"2025-0{n}-01"),
        }
        for n in range(1, 8)
    ]
    source = write_tables(
        tmp_path, bookings=bookings, lookup_codes=codes(attended_status=["Seen"])
    )
    assert [
        row.risk for row in jobs.missed_appointment_risk(spark, source).collect()
    ] == [0.2] * 4


def test_routing_outperforms_majority_class_baseline(spark, sample_tables):
    rows = [
        row
        for row in jobs.request_team_routing(spark, sample_tables).collect()
        if row.team
    ]
    majority_count = max(to_multiset((row.team,) for row in rows).values())
    assert sum(
        row.team == row.predicted_team for row in rows
    ) - majority_count >= 0.35 * len(rows)


def test_routing_has_no_label_leakage_and_ignores_comment_case(spark, awkward_tables):
    is_scored = col("recorded_at") >= "2025-06-02"
    masked_tables = override_table_values(
        spark,
        awkward_tables,
        "internal_requests",
        is_scored,
        team_code=None,
        comments=upper("comments"),
    )
    predictions = (
        jobs.request_team_routing(spark, awkward_tables).drop("team").collect()
    )
    masked_predictions = (
        jobs.request_team_routing(spark, masked_tables).drop("team").collect()
    )
    assert all(row.predicted_team and 0 <= row.confidence <= 1 for row in predictions)
    assert to_multiset(masked_predictions) == to_multiset(predictions)


def test_routing_handles_single_class_or_empty_training_set(spark, tmp_path):
    requests = [
        {"request_id": n, "team_code": 1, "recorded_at": at(f"2025-0{n}-01")}
        for n in (1, 7)
    ]
    source = write_tables(
        tmp_path, internal_requests=requests, lookup_codes=codes(team=["Desk"])
    )
    assert to_multiset(jobs.request_team_routing(spark, source)) == to_multiset(
        [(7, "desk", "desk", 1.0)]
    )
    untrained_df = jobs.request_team_routing(
        spark, source, score_from=day("2020-01-01")
    )
    assert to_multiset(untrained_df) == to_multiset(
        [(1, "desk", None, None), (7, "desk", None, None)]
    )


def test_forecast_is_no_worse_than_recent_site_mean_baseline(spark, large_tables):
    recent_df = jobs.weekly_demand_forecast(
        spark, large_tables, first_week=day("2025-06-09")
    )
    site_means = {
        row[:2]: row[2]
        for row in recent_df.groupBy("hospital", "service").avg("actual").collect()
    }
    rows = jobs.weekly_demand_forecast(spark, large_tables).collect()
    squared_error = sum((row.actual - row.forecast) ** 2 for row in rows)
    assert squared_error <= sum(
        (row.actual - site_means.get(row[:2], 0)) ** 2 for row in rows
    )


def test_forecast_tracks_level_shift_and_ignores_future_data(spark, tmp_path):
    steady_site, new_site, future_site = 2, 3, 4
    weekly_counts = {(steady_site, week): 20 for week in range(-30, 0)} | {
        (new_site, week): 60 for week in range(-8, 0)
    }
    weekly_counts |= {(new_site, 0): 500, (future_site, 1): 1}
    bookings = [
        {
            "service_code": 1,
            "hospital_code": hospital,
            "appointment_at": at("2025-08-06") + timedelta(weeks=week),
        }
        for (hospital, week), count in weekly_counts.items()
        for _ in range(count)
    ]
    source = write_tables(
        tmp_path,
        bookings=bookings,
        lookup_codes=codes(any=["TOP", "Steady", "Opened", "Future"]),
    )
    rows = jobs.weekly_demand_forecast(spark, source).collect()
    assert len(rows) == 16
    assert {row.hospital: row.forecast for row in rows} == pytest.approx(
        {"steady": 20, "opened": 60}, rel=0.1
    )
    assert [(row.week_start, row.actual) for row in rows if row.actual] == [
        (day("2025-08-04"), 500)
    ]


def test_linkage_recovers_matches_with_masked_identifiers(spark, large_tables):
    person_keys = dict(
        jobs.patient_identity_clusters(spark, large_tables)
        .drop("cluster_size")
        .collect()
    )
    unmerged_ids = F.filter(
        "identifiers",
        lambda identifier: (identifier["id_type"] == -1905)
        & identifier["merged"].isNull(),
    )
    masked_tables = override_table_values(
        spark,
        large_tables,
        "patients",
        pmod(xxhash64("patient_key"), 3) == 0,
        identifiers=unmerged_ids,
    )
    masked_cluster_count = (
        jobs.patient_identity_clusters(spark, masked_tables)
        .select("person_key")
        .distinct()
        .count()
    )

    def get_linked_person_pairs(source):
        return [
            (person_keys[link[0]], person_keys[link[1]])
            for link in jobs.fuzzy_patient_linkage(spark, source).collect()
        ]

    # Links that are proposed even with all identifiers present have no ground truth.
    unlabelled_pairs = set(get_linked_person_pairs(large_tables))
    is_correct = [
        left == right
        for left, right in get_linked_person_pairs(masked_tables)
        if (left, right) not in unlabelled_pairs
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)
    # Recall is limited: a third of the records have no activity, so they can only be matched on name.
    assert sum(is_correct) >= 0.5 * (
        masked_cluster_count - len(set(person_keys.values()))
    )


def generate_patients():
    """Generate synthetic patients, ten of whom have a duplicate record linked by national number."""

    def make_name(number):
        return "".join(chr(ord("a") + int(digit)) for digit in str(number))

    people = [
        (make_name(n), make_name(n + 500), day("1990-01-01") + timedelta(n), f"Q{n}", n)
        for n in range(200)
    ]
    return people + people[:10]


def run_patient_linkage(spark, folder, people, **parameters):
    patients, activity = [], []
    for key, (forename, surname, dob, postcode, national_id) in enumerate(people):
        identifiers = [
            {"id_type": -1905, "id_value": f"P{key}"},
            {"id_type": -9, "id_value": str(national_id)},
        ]
        patients.append(
            {
                "patient_key": key,
                "forename": forename,
                "surname": surname,
                "identifiers": identifiers,
            }
        )
        activity.append(
            {
                "unique_id": str(key),
                "patient_id": f"P{key}",
                "dob": dob,
                "postcode": postcode,
            }
        )
    source = write_tables(folder, patients=patients, patient_activity=activity)
    return jobs.fuzzy_patient_linkage(spark, source, **parameters)


def test_linkage_matches_changed_name_but_not_common_names_or_placeholders(
    spark, tmp_path
):
    cases = [
        ("Zoë", "Vale", day("1985-05-05"), "QZ1 1AA", 900),
        ("ZOE", "Marsh", day("1985-05-05"), "qz11aa", 901),
        *(
            ("Sam", "Smith", day("1970-01-01") + timedelta(n), f"QS{n}", 910 + n)
            for n in range(30)
        ),
        *(
            (
                "DummyForename",
                "DummySurname",
                day("1900-01-01"),
                "no fixed address",
                950 + n,
            )
            for n in range(2)
        ),
    ]
    links = run_patient_linkage(spark, tmp_path, generate_patients() + cases)
    assert to_multiset(links.drop("probability")) == to_multiset(
        [(211, 210, "forename+dob+postcode")]
    )


@pytest.mark.parametrize("direction", [1, -1])
def test_name_collision_does_not_suppress_links_in_either_key_order(
    spark, tmp_path, direction
):
    cases = [
        ("Ysolde", "Quill", day("1960-01-01"), "QY1", 900),
        ("Ysolde", "Quill", day("1999-09-09"), "QY2", 901),
        ("Ysolde", "Quill", None, None, 902),
        *(
            ("Xan", "Wray", day("1971-01-01"), "QX1", national_id)
            for national_id in (903, 904)
        ),
    ]
    people = generate_patients() + cases[::direction]
    # Matching only on a name shared by three people gives a probability of about 0.28 here.
    links = run_patient_linkage(spark, tmp_path, people, min_probability=0.25).collect()
    assert sorted(sorted(people[key][-1] for key in link[:2]) for link in links) == [
        [900, 902],
        [901, 902],
        [903, 904],
    ]
