"""Shared transformations for jobs on the activity table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from clinicmart.functions.columns import ColumnOrName
from clinicmart.functions.text import default_blank, normalise_key
from clinicmart.operators.ranking import top_n_per_key
from clinicmart.sources.codes import CodeBook

UNKNOWN_AREA = "X99999999"


def deduplicate_activity(activity: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``unique_id`` and the given columns, and drop duplicates.

    Rows with the same ``unique_id`` are exact duplicates, so columns can be pruned before the shuffle.
    """
    return activity.select("unique_id", *columns).distinct()


def get_latest_extracts(extracts: DataFrame) -> DataFrame:
    """Return the latest source system extract for each activity row."""
    return top_n_per_key(extracts, ["unique_id"], [desc("extract_id")])


def with_residence(activity: DataFrame, codes: CodeBook) -> DataFrame:
    """Add ``lsoa`` and ``local_authority`` by postcode lookup, defaulting to ``UNKNOWN_AREA``."""
    area_cols = {"lsoa": "lsoa", "local_authority": "local_authority"}
    enriched = codes.look_up(
        activity, "postcode", "postcode", key=normalise_key, **area_cols
    )
    return enriched.withColumns(
        {name: default_blank(name, UNKNOWN_AREA) for name in area_cols}
    )
