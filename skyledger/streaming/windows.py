"""Window metrics over a stream of raw rows: 7-day rolling metrics and alerts for extreme anomalies.

A late or revised day affects only the windows that contain it, so each micro-batch recomputes one
date range per city and leaves the rest of the series unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.values import first_matching_label
from skyledger.operators.ranges import explode_range_months
from skyledger.plans.metrics import MONTH_DAYS, WEEK_DAYS, with_metrics
from skyledger.plans.spells import classify_anomaly
from skyledger.plans.staging import (
    CITY_DAYS,
    by_city,
    nullify_non_finite_measures,
    derive_staging_columns,
)
from skyledger.schemas import DATE, DAY_KEY, DOUBLE, BOOLEAN, RAW_SCHEMA, TEXT, schema
from skyledger.session import materialize
from skyledger.sources.changes import ChangeLog, RowSelector, append_idempotent
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.batches import cities_of, start
from skyledger.streaming.days import held_days

ALERT_ZSCORE_THRESHOLD = 3.0

ROLLING_SCHEMA = schema(
    city=TEXT,
    date=DATE,
    is_missing_day=BOOLEAN,
    temp_mean_ma_7d_c=DOUBLE,
    precip_rolling_7d_mm=DOUBLE,
)
ALERTS_SCHEMA = schema(
    city=TEXT,
    date=DATE,
    kind=TEXT,
    is_forecast=BOOLEAN,
    temp_mean_c=DOUBLE,
    temp_anomaly_c=DOUBLE,
    temp_anomaly_zscore=DOUBLE,
)
_SPANS_SCHEMA = schema(city=TEXT, first_date=DATE, last_date=DATE)
_TEMPERATURE_COLUMNS = ("temp_max_c", "temp_min_c", "temp_mean_c")


def rolling_table(warehouse: Warehouse) -> ChangeLog:
    """Return the table of 7-day mean temperature and total precipitation per city and calendar day."""
    return warehouse.change_log("rolling_metrics", ROLLING_SCHEMA, DAY_KEY)


def follow_rolling_metrics(
    stream: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains `rolling_table`, recomputing the seven windows that contain each incoming day."""
    table = rolling_table(warehouse)

    def write_changes(existing: DataFrame, metrics: DataFrame, batch_id: int) -> None:
        table.put(table.changes(existing, metrics), batch_id)

    input_columns = (*_TEMPERATURE_COLUMNS, "precipitation_mm")
    return _start_window_metrics_stream(
        stream,
        warehouse,
        "rolling_metrics",
        table,
        input_columns,
        WEEK_DAYS - 1,
        write_changes,
        every,
    )


def alerts_table(warehouse: Warehouse) -> ChangeLog:
    """Return the table of active alerts for extreme temperature anomalies."""
    return warehouse.change_log("anomaly_alerts", ALERTS_SCHEMA, DAY_KEY)


def follow_anomaly_alerts(
    stream: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    min_score: float = ALERT_ZSCORE_THRESHOLD,
) -> StreamingQuery:
    """Start a query that maintains `alerts_table` as daily values and baselines are revised.

    Every change is also appended to `alert_events`, as 'raised', 'updated' or 'withdrawn'.
    """
    table = alerts_table(warehouse)

    def write_changes(existing: DataFrame, metrics: DataFrame, batch_id: int) -> None:
        alerts = metrics.withColumn("kind", classify_anomaly(min_score)).dropna(
            subset="kind"
        )
        changes = materialize(table.changes(existing, alerts), "alert-changes")
        event_type = first_matching_label(
            {
                "raised": F.col("is_new"),
                "withdrawn": F.col("is_deleted"),
                "updated": F.lit(True),
            }
        )
        events = changes.select(
            F.lit(batch_id).cast("long").alias("batch_id"),
            event_type.alias("event"),
            *ALERTS_SCHEMA.names,
        )
        append_idempotent(
            warehouse.table("alert_events", events.schema), events, batch_id
        )
        table.put(changes, batch_id)

    input_columns = (*_TEMPERATURE_COLUMNS, "is_forecast")
    return _start_window_metrics_stream(
        stream,
        warehouse,
        "anomaly_alerts",
        table,
        input_columns,
        MONTH_DAYS,
        write_changes,
        every,
    )


def _start_window_metrics_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    output: ChangeLog,
    input_columns: Sequence[str],
    lookback_days: int,
    write_changes: Callable[[DataFrame, DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """For each micro-batch, call `write_changes` with the stale `output` rows, their new metrics and the batch id.

    Metrics use only `input_columns`. Each day also falls in the windows of the next `lookback_days` days.
    """
    daily_state = held_days(warehouse, job_name)
    spans = warehouse.change_log(
        f"{job_name}_spans", _SPANS_SCHEMA, ["city"], partitioning=None
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        daily_state.put(batch, batch_id)
        city_filter = cities_of(batch, by_city)
        stale_ranges = materialize(
            _find_stale_ranges(
                batch, spans.read(only=city_filter, before=batch_id), lookback_days
            ),
            "stale-ranges",
        )
        existing = output.read(
            output.table.partitions_of(explode_range_months(stale_ranges)),
            city_filter,
            before=batch_id,
        )
        existing = existing.join(stale_ranges, "city").filter(
            "date BETWEEN first_date AND last_date"
        )
        write_changes(
            existing,
            _recompute_metrics(
                daily_state, input_columns, city_filter, stale_ranges, lookback_days
            ),
            batch_id,
        )
        spans.put(
            stale_ranges.select("city", "series_first", "series_last").toDF(
                *_SPANS_SCHEMA.names
            ),
            batch_id,
        )

    return start(
        nullify_non_finite_measures(stream), warehouse, job_name, process_batch, every
    )


def _find_stale_ranges(
    batch: DataFrame, spans: DataFrame, lookback_days: int
) -> DataFrame:
    """Return the updated series bounds and the date range to recompute for each city in the batch.

    The range covers the windows that contain the incoming days, any dates that extend the series at
    either end, and the previously incomplete windows at the old start of a backfilled series.
    """
    batch_first, batch_last, old_first, old_last = map(
        F.col, ("first_date", "last_date", "old_first", "old_last")
    )
    series_last = F.greatest(batch_last, old_last)
    last_changed_date = F.greatest(
        batch_last, F.when(batch_first < old_first, old_first)
    )
    return (
        CITY_DAYS.spans(batch)
        .join(spans.toDF("city", "old_first", "old_last"), "city", "left")
        .select(
            "city",
            F.least(batch_first, old_first).alias("series_first"),
            series_last.alias("series_last"),
            F.least(batch_first, F.date_add(old_last, 1)).alias("first_date"),
            F.least(F.date_add(last_changed_date, lookback_days), series_last).alias(
                "last_date"
            ),
        )
    )


def _recompute_metrics(
    daily_state: ChangeLog,
    input_columns: Sequence[str],
    city_filter: RowSelector,
    stale_ranges: DataFrame,
    lookback_days: int,
) -> DataFrame:
    """Recompute metrics for every calendar day in `stale_ranges`, from those days and the preceding `lookback_days`."""
    bounds = ("first_date", "last_date")
    lookback_start = F.greatest("series_first", F.date_sub("first_date", lookback_days))
    input_ranges = stale_ranges.withColumns(
        {"stale_from": F.col("first_date"), "first_date": lookback_start}
    )
    rows = daily_state.read_columns(
        input_columns,
        daily_state.table.partitions_of(explode_range_months(input_ranges)),
        city_filter,
    )
    null_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in RAW_SCHEMA
        if field.name not in rows.columns
    }
    staged = derive_staging_columns(rows.withColumns(null_columns))
    input_rows = staged.join(input_ranges, "city").filter(
        F.col("date").between(*map(F.col, bounds))
    )
    gap_filled = CITY_DAYS.fill_gaps(
        input_rows, "is_missing_day", ["series_first", "stale_from"], bounds
    )
    return with_metrics(
        gap_filled, day_number=F.datediff("date", "series_first") + 1
    ).filter("date >= stale_from")
