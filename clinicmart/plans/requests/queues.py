"""Work queues, searches and counts of internal requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode_outer

from clinicmart.defaults import AS_OF
from clinicmart.functions.dates import Period, date_of, date_literal
from clinicmart.functions.text import (
    flatten_lines,
    fold_columns,
    concat_ws_strict,
    contains_any,
    split_location_team,
    text_in,
)
from clinicmart.operators.joins import skew_join
from clinicmart.plans.patients import (
    drop_test_records,
    is_test_patient,
    explode_patient_numbers,
)
from clinicmart.sources.codes import CodeBook
from clinicmart.sources.warehouse import Source, Warehouse


def internal_request_queue(
    spark: SparkSession,
    source: Source,
    *,
    since: date = date(2025, 6, 2),
    location: str = "Helpline",
    team: str = "Centre Operations",
    type_contains: str = "lead",
    reason: str = "Please listen to recording",
) -> DataFrame:
    """Build a team's decoded work queue. Defaults to requests for a lead to review a recording.

    Returns one row per combination of request, patient number and eligible referral contract.
    """
    warehouse = Warehouse(spark, source)
    codes = warehouse.codes
    requests = with_team(warehouse.between("internal_requests", since), codes)
    requests = codes.decode(
        requests, request_type="type_code", request_reason="reason_code"
    ).filter(
        text_in("location", location)
        & text_in("team", team)
        & contains_any("request_type", type_contains)
        & text_in("request_reason", reason)
    )
    requests = explode_patient_numbers(
        requests,
        warehouse.table("patients"),
        is_test_patient().alias("dummy"),
        include_merged=True,
    )
    referrals = warehouse.table("referrals").select(
        "referral_id", "referred_at", "service_code", "contracts"
    )
    requests = skew_join(
        requests.filter(~col("dummy")), referrals, ["referral_id"], "left"
    )
    return codes.decode(
        requests, request_status="status_code", service="service_code"
    ).select(
        "request_id",
        col("patient_id").alias("client_id"),
        "referral_id",
        date_of("referred_at").cast("string").alias("referral_date"),
        "team",
        "location",
        "request_type",
        "request_reason",
        "request_status",
        "recorded_at",
        date_of("recorded_at").alias("request_date"),
        concat_ws_strict(" ", "staff_forename", "staff_surname").alias("recorded_by"),
        flatten_lines("comments").alias("comments"),
        "service",
        explode_outer("contracts").alias("contract_name"),
    )


def previous_quarter_requests(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Count the previous quarter's requests for non-test patients by location, team and status.

    The cutoff is 00:00 on the last day of the quarter, so that figures reconcile with those
    reported from the source system.
    """
    warehouse = Warehouse(spark, source)
    quarter = Period.previous_quarter(as_of)
    requests = warehouse.between(
        "internal_requests", quarter.start, quarter.end
    ).filter(quarter.holds("recorded_at"))
    requests = with_team(
        drop_test_records(requests, warehouse.table("patients")), warehouse.codes
    )
    return (
        warehouse.codes.decode(requests, request_status="status_code")
        .groupBy(*fold_columns("location", "team", "request_status"))
        .agg(
            date_literal(quarter.start).alias("quarter_start"),
            date_literal(quarter.end).alias("quarter_end"),
            count("*").alias("requests"),
        )
    )


def request_comment_search(
    spark: SparkSession, source: Source, *, terms: tuple[str, ...] = ("save", "system")
) -> DataFrame:
    """Find requests across all teams whose comments contain any search term. The defaults target system faults."""
    warehouse = Warehouse(spark, source)
    matches = with_team(
        warehouse.table("internal_requests").filter(contains_any("comments", *terms)),
        warehouse.codes,
    )
    return matches.select(
        "request_id",
        "location",
        "team",
        "recorded_at",
        flatten_lines("comments").alias("comments"),
    )


def with_team(requests: DataFrame, codes: CodeBook) -> DataFrame:
    """Add the ``location`` and ``team`` that a request is addressed to."""
    location, team = split_location_team("team")
    return codes.decode(requests, team="team_code").withColumns(
        {"location": location, "team": team}
    )
