"""Export results to downstream consumers as CSV files or SQL views."""

from pyspark.sql import DataFrame

from clinicmart.sources.store import FileFormat, PublishedTable
from clinicmart.sources.views import qualify_view_name

# Spark's CSV defaults trim whitespace, escape with backslashes and read empty strings as null. These options
# write null as an empty field and an empty string as "", so every value round-trips. The reader can only
# distinguish the two if nullValue is a separate sentinel, here prefixed with a Unicode noncharacter.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",
}
CSV = FileFormat(
    "csv",
    write_options={
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    read_options={
        **_CSV_DIALECT,
        "multiLine": "true",
        "nullValue": "\uffffnull",
        "mode": "FAILFAST",
    },
)


def publish_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session-scoped temporary view and return the view as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_persistent_view(table: PublishedTable, name: str) -> DataFrame:
    """Create a catalog view over the table's current version and return the view as a DataFrame.

    The view persists for the lifetime of the catalog. Unlike a view from ``PublishedTable.expose``, it is pinned
    to this version regardless of the outcome of later rebuilds.
    """
    spark = table.spark
    qualified_name = qualify_view_name(table.spark, name)
    table.show_as(qualified_name, table.version())
    # A temporary view with the same name would shadow the catalog view in this session.
    spark.catalog.dropTempView(name)
    return spark.table(qualified_name)
