"""Warehouse tables maintained by the jobs, stored under one root folder."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.functions.dates import key_month, format_year_month
from skyledger.plans.staging import WET_DAY_MM, build_staging_sql
from skyledger.session import new_work_path
from skyledger.sources.changes import CHANGE_METADATA_SCHEMA, CURRENT_BY_KEY, ChangeLog
from skyledger.sources.tables import Partitioning, Table, TableVersion
from skyledger.sources.views import current_rows_sql, create_or_replace_view

# Loads cover nearly all cities but only recent dates, so they rewrite only a few monthly partitions.
BY_MONTH = Partitioning("month", lambda: format_year_month("date"))
# For tables that are often filtered to a few cities.
BY_MONTH_AND_CITY = Partitioning("month", BY_MONTH.label, order=schemas.DAY_KEY)
# The history table is joined on its key, so the partition is derived from the key.
BY_KEY_MONTH = Partitioning("month", key_month, order=("weather_key",))
# A run id can be any string, so its hash is used as the folder name.
BY_RUN = Partitioning("run", lambda: F.sha2("run_id", 256))

# Derived table metadata: the raw table folders that it was built from.
RAW_FOLDERS_KEY = "raw_folders"
# Raw table metadata: the folders known to have no duplicate (city, date) keys.
CHECKED_FOLDERS_KEY = "checked_folders"
# Metrics table metadata: the settings that it was built with.
SETTINGS_KEY = "settings"
# Catalog view names of the main tables.
PUBLIC_NAMES = {
    "raw": "weather_daily",
    "codes": "wmo_weather_codes",
    "metrics": "weather_daily_metrics",
    "summary": "weather_city_summary",
    "history": "snapshot_weather_daily",
}
PUBLIC_STAGING_VIEW = "stg_weather_daily"


def run_partition_label(run_id: str) -> str:
    """Return the `BY_RUN` partition label for a run."""
    return hashlib.sha256(run_id.encode()).hexdigest()


def has_unique_keys(version: TableVersion) -> bool:
    """Return whether a version of the raw table is known to be unique on (city, date)."""
    return version.notes.get(CHECKED_FOLDERS_KEY) == version.folders


def read_date_range(
    table: Table, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Read dates in [`start`, `end`) from a month-partitioned table, pruning other months before listing files."""
    first_date = start or date.min
    last_date = end - timedelta(days=1) if end else date.max
    months = [
        month
        for month in table.version().folders
        if first_date.isoformat()[:7] <= month <= last_date.isoformat()[:7]
    ]
    return table.read(months).filter(
        f"date BETWEEN DATE'{first_date}' AND DATE'{last_date}'"
    )


@dataclass(frozen=True)
class Warehouse:
    """The tables under `root`, which must be accessible to all executors.

    If a catalog `namespace` is given, every commit to a main table also updates its view in that namespace.
    """

    spark: SparkSession
    root: str
    namespace: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, namespace: str | None = None) -> Warehouse:
        """Create an empty warehouse in the session's shared work folder."""
        return cls(spark, new_work_path(spark, "warehouse"), namespace)

    def table(
        self, name: str, schema: StructType, partitioning: Partitioning | None = None
    ) -> Table:
        """Return the table with the given name."""
        return Table(
            self.spark,
            f"{self.root}/{name}",
            schema,
            partitioning,
            partial(self._update_view, name),
        )

    def change_log(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        precedence: Sequence[str] = ("batch_id",),
        partitioning: Partitioning | None = BY_MONTH_AND_CITY,
    ) -> ChangeLog:
        """Return the named table as a change log for rows of `schema`."""
        return ChangeLog(
            self.table(
                name, StructType([*schema, *CHANGE_METADATA_SCHEMA]), partitioning
            ),
            keys,
            precedence,
        )

    def update_views(self) -> None:
        """Refresh the views of all main tables, including any left stale by an interrupted job or another session."""
        for name in PUBLIC_NAMES:
            self._update_view(name, getattr(self, name))

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a report table with `df` and return the written rows."""
        table = self.table(name, df.schema)
        table.replace(df)
        return table.read()

    def publish_row(self, name: str, values: Mapping[str, Column]) -> None:
        """Overwrite a table with a single row of constants, such as model parameters."""
        self.publish(
            name,
            self.spark.range(1, numPartitions=1)
            .withColumns(dict(values))
            .select(*values),
        )

    def open(self, name: str) -> Table:
        """Open an existing table for reading."""
        return Table.open(self.spark, f"{self.root}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read the current rows of an existing table or change log."""
        table = self.open(name)
        change_log_args = table.version().notes.get(CURRENT_BY_KEY)
        return (ChangeLog(table, *change_log_args) if change_log_args else table).read()

    @cached_property
    def responses(self) -> Table:
        """The log of calls to the weather service."""
        return self.table("responses", schemas.RESPONSES_SCHEMA)

    @cached_property
    def raw(self) -> Table:
        """The loaded daily rows."""
        return self.table("raw", schemas.RAW_SCHEMA, BY_MONTH_AND_CITY)

    @cached_property
    def ledger(self) -> Table:
        """The audit log of each load's outcome per city."""
        return self.table("load_ledger", schemas.LEDGER_SCHEMA, BY_RUN)

    @cached_property
    def codes(self) -> Table:
        """The weather code lookup table."""
        return self.table("codes", schemas.CODES_SCHEMA)

    @cached_property
    def metrics(self) -> Table:
        """The daily metrics."""
        return self.table("metrics", schemas.METRICS_SCHEMA, BY_MONTH_AND_CITY)

    @cached_property
    def summary(self) -> Table:
        """The summary statistics per city."""
        return self.table("summary", schemas.SUMMARY_SCHEMA)

    @cached_property
    def history(self) -> Table:
        """The version history of each forecast and observation."""
        return self.table("history", schemas.HISTORY_SCHEMA, BY_KEY_MONTH)

    def _update_view(self, name: str, table: Table) -> None:
        if self.namespace and name in PUBLIC_NAMES:
            create_or_replace_view(
                self.spark, self.namespace, PUBLIC_NAMES[name], current_rows_sql(table)
            )
            if name == "raw":
                self._update_staging_view(table)

    def _update_staging_view(self, raw: Table) -> None:
        """Pin the staging view to the current raw folders, so it never assumes that a later commit has unique keys."""
        wet_day_mm = (
            self.metrics.version()
            .notes.get(SETTINGS_KEY, {})
            .get("wet_day_mm", WET_DAY_MM)
        )
        query = build_staging_sql(
            f"({current_rows_sql(raw)})", wet_day_mm, has_unique_keys(raw.version())
        )
        create_or_replace_view(self.spark, self.namespace, PUBLIC_STAGING_VIEW, query)
