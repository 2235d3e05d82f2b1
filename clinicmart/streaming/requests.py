"""Streaming job over internal requests."""

from pyspark.sql import DataFrame, SparkSession

from clinicmart.plans.patients import get_non_test_patients
from clinicmart.plans.requests.queues import with_team
from clinicmart.sources.store import Output, Store
from clinicmart.sources.warehouse import Source, Warehouse
from clinicmart.streaming.runner import StreamSource
from clinicmart.streaming.static_side import StaticLookup

UNFINISHED_STATUSES = ("Open", "In Progress")


def stream_request_queue(
    spark: SparkSession,
    source: Source,
    *,
    landing: str | None = None,
    output: Output = None
) -> DataFrame:
    """Decode incoming unfinished requests for non-test patients and append them to table ``request_queue``."""
    warehouse = Warehouse(spark, source)
    store = Store(spark, output)
    queue = store.table("request_queue")
    codes = warehouse.codes

    def decode_unfinished(requests: DataFrame) -> DataFrame:
        unfinished = with_team(
            codes.keep_labelled(requests, "status_code", *UNFINISHED_STATUSES), codes
        )
        return codes.decode(
            unfinished, request_type="type_code", request_reason="reason_code"
        ).select(
            "request_id",
            "patient_key",
            "location",
            "team",
            "request_type",
            "request_reason",
            "recorded_at",
        )

    def enqueue(requests: DataFrame, tag: str) -> None:
        queue.append(lookup.join(requests).drop("patient_key"), tag)

    columns = [
        "request_id",
        "patient_key",
        "team_code",
        "type_code",
        "reason_code",
        "status_code",
        "recorded_at",
    ]
    with StaticLookup(
        get_non_test_patients(warehouse.table("patients")), "patient_key"
    ) as lookup:
        StreamSource(warehouse, "internal_requests", landing, columns).process(
            decode_unfinished, queue, enqueue
        )
    return queue.read()
