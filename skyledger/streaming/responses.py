"""Streaming jobs over service responses: continuous ingestion and fetch health metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skyledger.functions.dates import utc_date
from skyledger.jobs.ingest import rejections, screen_responses
from skyledger.operators.ranges import explode_range_days
from skyledger.operators.ranking import deduplicate_by_key
from skyledger.plans.loading import to_raw_rows
from skyledger.plans.responses import distinct_responses, flatten
from skyledger.plans.staging import LOAD_PRECEDENCE, nullify_non_finite_measures
from skyledger.schemas import (
    DAY_KEY,
    DOUBLE,
    HTTP_OK,
    TIMESTAMP,
    LONG,
    RAW_SCHEMA,
    TEXT,
    schema,
)
from skyledger.session import materialize
from skyledger.sources.changes import ChangeLog, append_idempotent
from skyledger.sources.tables import Partitioning
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.batches import start

HTTP_TOO_MANY_REQUESTS = 429
# Raw table metadata: the folders of streamed rows that have already been merged into it.
STREAMED_FOLDERS_KEY = "streamed_folders"

HEALTH_SCHEMA = schema(
    run_id=TEXT,
    window_start=TIMESTAMP,
    calls=LONG,
    ok=LONG,
    throttled=LONG,
    timeouts=LONG,
    other_errors=LONG,
    retries=LONG,
    failure_rate=DOUBLE,
)
_SEEN_RESPONSES_SCHEMA = schema(response_id=LONG, fetched_at=TIMESTAMP)
_BY_FETCH_DAY = Partitioning(
    "day", lambda: utc_date("fetched_at").cast("string"), order=("fetched_at",)
)


def streamed_rows_table(warehouse: Warehouse) -> ChangeLog:
    """Return the change log of raw rows from streamed responses, each with its `response_id`."""
    row_schema = StructType([*RAW_SCHEMA, *schema(response_id=LONG)])
    return warehouse.change_log(
        "streamed_raw", row_schema, DAY_KEY, ["loaded_at", "response_id"]
    )


def follow_responses(
    stream: DataFrame, warehouse: Warehouse, cities: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert valid responses into `streamed_rows_table` and append rejected ones to `unusable_responses`.

    A response replaces its city's rows from its first to its last date, with tombstones for missing dates. The
    latest response takes precedence per date, so a late, older one only affects dates that no newer one covers.
    """
    table = streamed_rows_table(warehouse)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        validated = screen_responses(distinct_responses(batch), cities)
        rejected = rejections(validated)
        append_idempotent(
            warehouse.table("unusable_responses", rejected.schema), rejected, batch_id
        )

        accepted = validated.filter(F.col("reason").isNull())
        records = flatten(accepted, "response_id", "fetched_at")
        raw_rows = to_raw_rows(
            records, F.col("run_id"), F.col("fetched_at"), "response_id"
        )
        bounds = F.array_min("dates").alias("first_date"), F.array_max("dates").alias(
            "last_date"
        )
        date_ranges = accepted.select(
            "city",
            "response_id",
            F.col("fetched_at").alias("loaded_at"),
            "dates",
            *bounds,
        )
        ranges_with_gaps = date_ranges.filter(
            "datediff(last_date, first_date) >= size(dates)"
        )
        tombstones = (
            explode_range_days(ranges_with_gaps)
            .filter("NOT array_contains(dates, date)")
            .withColumn("is_deleted", F.lit(True))
        )
        table.put(
            raw_rows.withColumn("is_deleted", F.lit(False)).unionByName(
                tombstones, allowMissingColumns=True
            ),
            batch_id,
        )

    return start(stream, warehouse, "responses", process_batch, every)


def merge_streamed_rows(warehouse: Warehouse) -> None:
    """Merge the changed months of streamed rows into the raw table in one commit, keeping the latest load per key.

    This rewrites whole monthly partitions, so call it when batch jobs need the rows, not for every micro-batch.
    """
    raw = warehouse.raw
    streamed = streamed_rows_table(warehouse)
    version = streamed.table.version()
    if changed_months := version.changed_since(
        raw.version().notes.get(STREAMED_FOLDERS_KEY, {})
    ):
        combined = streamed.table.read(changed_months, version).unionByName(
            raw.read(changed_months), allowMissingColumns=True
        )
        latest = deduplicate_by_key(
            nullify_non_finite_measures(combined),
            DAY_KEY,
            [*streamed.precedence, *LOAD_PRECEDENCE[1:]],
        )
        raw.replace(
            latest.filter("is_deleted IS NOT TRUE"),
            changed_months,
            **{STREAMED_FOLDERS_KEY: version.folders},
        )


def health_table(warehouse: Warehouse) -> ChangeLog:
    """Return the table of call counts by outcome per run and window. It grows with time, not with the city count."""
    return warehouse.change_log(
        "fetch_health", HEALTH_SCHEMA, ["run_id", "window_start"], partitioning=None
    )


def follow_fetch_health(
    stream: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    window: str = "5 minutes",
) -> StreamingQuery:
    """Start a query that maintains `health_table`, counting each response once despite duplicate or late delivery.

    Seen response ids are partitioned by fetch date, and each micro-batch reads only the partitions for its dates.
    """
    health = health_table(warehouse)
    seen_ids = warehouse.table(
        "fetch_health_ids", _SEEN_RESPONSES_SCHEMA, _BY_FETCH_DAY
    )
    status = F.col("status")
    count_conditions = {
        "calls": F.lit(True),
        "ok": status == HTTP_OK,
        "throttled": status == HTTP_TOO_MANY_REQUESTS,
        "timeouts": status.isNull(),
        "other_errors": ~status.isin(HTTP_OK, HTTP_TOO_MANY_REQUESTS),
        "retries": F.col("attempt") > 1,
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_responses = batch.distinct().join(
            seen_ids.read(seen_ids.partitions_of(batch)),
            _SEEN_RESPONSES_SCHEMA.names,
            "left_anti",
        )
        new_responses = materialize(new_responses, "fresh-calls")
        batch_counts = (
            new_responses.groupBy("run_id", F.window("fetched_at", window))
            .agg(
                *(
                    F.count_if(condition).alias(name)
                    for name, condition in count_conditions.items()
                )
            )
            .select(
                "run_id", F.col("window.start").alias("window_start"), *count_conditions
            )
        )
        existing_counts = (
            health.read()
            .join(batch_counts.select(*health.keys), list(health.keys), "left_semi")
            .drop("failure_rate")
        )
        totals = (
            batch_counts.unionByName(existing_counts)
            .groupBy(*health.keys)
            .agg(*(F.sum(name).alias(name) for name in count_conditions))
        )
        # Write the counts first: once the ids are stored, a retried batch drops those responses as duplicates.
        health.put(
            totals.withColumn("failure_rate", F.expr("(calls - ok) / calls")), batch_id
        )
        append_idempotent(seen_ids, new_responses, batch_id)

    return start(
        stream.drop("body", "city"), warehouse, "fetch_health", process_batch, every
    )
