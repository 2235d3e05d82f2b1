"""Catalog views for querying the library's tables in plain SQL, without depending on the library."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from clinicmart.functions.columns import backticked
from clinicmart.sources.files import Folder


def qualify_view_name(spark: SparkSession, name: str) -> str:
    """Return the quoted, database-qualified view name, which resolves identically in every session."""
    parts = name.split(".") if "." in name else [spark.catalog.currentDatabase(), name]
    return ".".join(map(backticked, parts))


def create_database(spark: SparkSession, name: str, folder: str) -> None:
    """Create a database located at ``folder`` if it does not already exist."""
    location = (
        unquote(Folder(spark, folder).uri()).replace("\\", "\\\\").replace("'", "\\'")
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {backticked(name)} LOCATION '{location}'")


def create_or_replace_view(
    spark: SparkSession,
    view: str,
    schema: StructType,
    path: str,
    folders: Sequence[str],
) -> None:
    """Create or replace a view over the Parquet files in the given subfolders of ``path``.

    The update is atomic, so a reader sees either all of the old folders or all of the new ones.
    """
    if folders:
        folder_glob = folders[0] if len(folders) == 1 else "{" + ",".join(folders) + "}"
        quoted_path = backticked(f"{unquote(Folder(spark, path).uri())}/{folder_glob}")
        query = f"SELECT {', '.join(map(backticked, schema.names))} FROM parquet.{quoted_path}"
    else:
        nulls = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {backticked(field.name)}"
            for field in schema
        )
        query = f"SELECT {', '.join(nulls)} WHERE false"
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
    )
