"""Persistent catalog views that expose a table's current version to any SQL client."""

from __future__ import annotations

from pyspark.sql import SparkSession

from skyledger.sources.files import Files
from skyledger.sources.tables import Table


def create_or_replace_view(
    spark: SparkSession, namespace: str, name: str, query: str
) -> None:
    """Create a view or atomically replace its query, so readers see either the old or the new definition.

    Skip the update if the query is unchanged, because defining a view lists all of its files.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    view = f"{namespace}.{name}"
    if not spark.catalog.tableExists(view):
        spark.sql(f"CREATE VIEW {view} AS {query}")
    elif (
        not spark.sql(f"SHOW CREATE TABLE {view}")
        .first()[0]
        .rstrip()
        .endswith(f"AS {query}")
    ):
        spark.sql(f"ALTER VIEW {view} AS {query}")


def current_rows_sql(table: Table) -> str:
    """Build a SQL query that reads exactly the folders of the table's current version."""
    folders = ",".join(
        folder for folders in table.version().folders.values() for folder in folders
    )
    columns = ", ".join(
        f"CAST({field.name if folders else 'NULL'} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in table.schema
    )
    if not folders:
        return f"SELECT {columns} WHERE false"
    root = Files(table.spark, table.path).qualified(table.path).replace("`", "``")
    return f"SELECT {columns} FROM parquet.`{root}/{{{folders}}}`"
