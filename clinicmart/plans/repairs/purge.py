"""Deletion of bookings recorded in error or made for test patients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from clinicmart.operators.joins import anti_join, skew_join
from clinicmart.plans.patients import is_test_patient
from clinicmart.sources.scratch import snapshot
from clinicmart.sources.store import Output, Store
from clinicmart.sources.warehouse import Source, Warehouse


def purge_void_bookings(
    spark: SparkSession, source: Source, *, output: Output = None
) -> DataFrame:
    """Delete the bookings recorded in error or made for test patients, together with their history.

    Publishes ``bookings`` and ``booking_history``, and returns a summary of the remaining rows per booking
    ID. History is purged first, so a failure between the two writes leaves no orphaned history rows.
    """
    warehouse = Warehouse(spark, source)
    store = Store(spark, output)
    test_patients = (
        warehouse.table("patients")
        .filter(is_test_patient())
        .select("patient_key", lit(True).alias("dummy"))
    )
    flagged = skew_join(
        warehouse.table("bookings"), test_patients, ["patient_key"], "left"
    )
    void_booking_ids = snapshot(
        flagged.filter(col("rie") | col("dummy")).select("booking_id")
    )

    def purge_table(table_name: str) -> DataFrame:
        valid_rows = anti_join(
            warehouse.as_stored(table_name), void_booking_ids, ["booking_id"]
        )
        return store.table(table_name).replace(valid_rows).read().select("booking_id")

    history = purge_table("booking_history").withColumn("is_booking", lit(False))
    bookings = purge_table("bookings").withColumn("is_booking", lit(True))
    return (
        history.unionByName(bookings)
        .groupBy("booking_id")
        .agg(
            F.max("is_booking").alias("has_booking"),
            count_if(~col("is_booking")).alias("history_rows"),
        )
    )
