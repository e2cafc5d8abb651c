"""Compute the effect of loads on the raw table without writing to it.

A load is a range overwrite, not an upsert. For each city in a run's batch, it replaces all rows from
the city's first to last batch date, so stored days in that range are deleted if the batch omits them.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import month_index
from skyledger.functions.values import first_matching_label
from skyledger.operators.checks import count_rows_by_day
from skyledger.operators.joins import (
    broadcast_if_small,
    find_hot_key_hashes,
    join_skewed,
)
from skyledger.operators.ranges import join_ranges
from skyledger.operators.series import DailySeries
from skyledger.operators.versions import diff_snapshots
from skyledger.plans.staging import nullify_non_finite_measures, get_latest_rows
from skyledger.schemas import (
    COORDINATE,
    DAY_KEY,
    MAX_NAME_LENGTH,
    MAX_RUN_ID_LENGTH,
    LOCATION_COLUMNS,
    RAW_SCHEMA,
    READINGS,
)
from skyledger.session import materialize

COMMITTED = "committed"
EMPTY = "empty"
DUPLICATE_KEYS = "duplicate_keys"
MAX_BROADCAST_MONTHS = 100_000

_BATCH_SERIES = DailySeries(("run_id", "city"))


def has_long_name() -> Column:
    """Check whether the city or timezone exceeds the raw table's length limit. Values are never truncated."""
    return F.greatest(F.length("city"), F.length("timezone")) > MAX_NAME_LENGTH


def to_raw_rows(
    records: DataFrame, run_id: Column, loaded_at: Column, *extra_cols: str
) -> DataFrame:
    """Conform records to the raw schema plus `extra_cols`, with rounded coordinates, finite measures and load metadata."""
    return (
        nullify_non_finite_measures(records)
        .withColumns(
            {
                "latitude": F.col("latitude").try_cast(COORDINATE),
                "longitude": F.col("longitude").try_cast(COORDINATE),
                "load_run_id": run_id,
                "loaded_at": loaded_at,
            }
        )
        .select(*RAW_SCHEMA.names, *extra_cols)
    )


def conform_batches(batches: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into raw rows with load metadata and rejected records with a `reason`."""
    reason = first_matching_label(
        {
            **_rejection_conditions(),
            "run_id_too_long": F.length("run_id") > MAX_RUN_ID_LENGTH,
            "unknown_run": F.col("started_at").isNull(),
        }
    )
    run_start_times = broadcast_if_small(runs.select("run_id", "started_at"))
    validated = batches.join(run_start_times, "run_id", "left").withColumn(
        "reason", reason
    )
    accepted = to_raw_rows(
        validated.filter(F.col("reason").isNull()), F.col("run_id"), F.col("started_at")
    )
    return accepted, validated.dropna(subset="reason").drop("started_at")


def summarize_batch_ranges(batches: DataFrame) -> DataFrame:
    """Summarize each run and city: date range, row counts, duplicate dates, rejected rows and a content `digest`."""
    rejections = _rejection_conditions()
    rejections["too_long"] |= F.length("run_id") > MAX_RUN_ID_LENGTH
    # xxhash64 skips nulls, so without null flags a value would hash the same in adjacent columns.
    hash_inputs = [
        value
        for name in ("date", *LOCATION_COLUMNS, *READINGS)
        for value in (F.isnull(name), name)
    ]
    row_hash = F.xxhash64(*hash_inputs).cast("decimal(28)")
    partial_stats = count_rows_by_day(
        batches,
        _BATCH_SERIES.keys,
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("batch_rows"),
        F.count_if("is_forecast").alias("forecast_rows"),
        F.bit_xor(F.xxhash64(row_hash)).alias("_xor"),
        F.sum(row_hash).alias("_sum"),
        *[F.count_if(condition).alias(name) for name, condition in rejections.items()],
    )
    duplicate_days = F.sum(
        F.array_size(F.filter("_counts", lambda row_count: row_count > 1))
    )
    return partial_stats.groupBy(*_BATCH_SERIES.keys).agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        duplicate_days.alias("repeated_in_batch"),
        # Identical rows cancel out under XOR, so use the sum when there are duplicates.
        F.when(duplicate_days == 0, F.bit_xor("_xor"))
        .otherwise(F.xxhash64(F.sum("_sum")))
        .alias("digest"),
        *[
            F.sum(name).alias(name)
            for name in ("batch_rows", "forecast_rows", *rejections)
        ],
    )


def validate_runs(ranges: DataFrame, runs: DataFrame) -> DataFrame:
    """Add each run's batch size and `outcome` based on `summarize_batch_ranges`, assuming the raw table is valid."""
    size_cols = ["batch_rows", "forecast_rows"]
    sum_cols = [*size_cols, "repeated_in_batch", *_rejection_conditions()]
    totals = ranges.groupBy("run_id").agg(
        F.count("*").alias("cities"), *[F.sum(name).alias(name) for name in sum_cols]
    )
    rejection_reason = first_matching_label(
        {
            EMPTY: F.col("batch_rows") == 0,
            **{name: F.col(name) > 0 for name in _rejection_conditions()},
            DUPLICATE_KEYS: F.col("repeated_in_batch") > 0,
        }
    )
    return (
        runs.join(totals, "run_id", "left")
        .fillna(0, ["cities", *sum_cols])
        .select(
            *runs.columns,
            F.coalesce(rejection_reason, F.lit(COMMITTED)).alias("outcome"),
            "cities",
            *size_cols,
        )
    )


def get_committable_rows(batches: DataFrame, validated_runs: DataFrame) -> DataFrame:
    """Return raw rows for the runs that passed validation."""
    return to_raw_rows(
        _get_committable_records(batches, validated_runs),
        F.col("run_id"),
        F.col("started_at"),
    )


def run_ranges(rows: DataFrame) -> DataFrame:
    """Return the date range and `load_order` for each city and run. `rows` must include load metadata."""
    spans = DailySeries(("city", "loaded_at", "load_run_id")).spans(rows)
    return materialize(
        spans.select(
            "city", "first_date", "last_date", _load_order().alias("load_order")
        ),
        "run-ranges",
    )


def apply_runs(raw: DataFrame, rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Apply the raw rows of multiple runs in one pass, given their `run_ranges`, as if loaded sequentially."""
    joiner = _CityRangeJoiner(ranges, raw, rows)
    return nullify_non_finite_measures(joiner.uncovered(raw)).unionByName(
        _drop_superseded_rows(rows, joiner)
    )


def preview_runs(raw: DataFrame, batches: DataFrame) -> DataFrame:
    """Dry-run each run independently, counting per city the rows it would delete and duplicate keys that would fail it."""
    ranges = summarize_batch_ranges(batches)
    stored_counts = raw.groupBy(*DAY_KEY).agg(F.count("*").alias("copies"))
    duplicate_days = F.count_if(F.col("copies") > 1)
    in_range_counts = (
        join_ranges(stored_counts, _BATCH_SERIES.spans(batches), ["city"])
        .groupBy("run_id", "city")
        .agg(
            F.sum("copies").alias("stored_rows"),
            duplicate_days.alias("repeated_inside"),
        )
    )
    return (
        ranges.join(in_range_counts, ["run_id", "city"], "left")
        .join(
            stored_counts.groupBy("city").agg(
                duplicate_days.alias("repeated_anywhere")
            ),
            "city",
            "left",
        )
        .fillna(0, ["stored_rows", "repeated_inside", "repeated_anywhere"])
        .select(
            "run_id",
            "city",
            "first_date",
            "last_date",
            "batch_rows",
            "forecast_rows",
            "stored_rows",
            "repeated_in_batch",
            (F.col("repeated_anywhere") - F.col("repeated_inside")).alias(
                "repeated_outside"
            ),
        )
    )


def build_run_report(
    raw: DataFrame, batches: DataFrame, validated_runs: DataFrame
) -> DataFrame:
    """Report each run's deleted and inserted row counts and the resulting table size, with runs applied in `turn` order.

    The loads are not replayed. Each deletion is attributed to the first later run whose range covers the row.
    """
    is_committed = F.col("outcome") == COMMITTED
    stored = raw.select(*DAY_KEY)
    inserted = _get_committable_records(batches, validated_runs).select(
        *DAY_KEY, "turn"
    )
    rows = stored.withColumn("since", F.lit(0)).unionByName(
        inserted.withColumnRenamed("turn", "since")
    )
    ranges = DailySeries(("city", "turn")).spans(inserted)
    deleted_counts = (
        _CityRangeJoiner(ranges, rows)
        .join(rows, "inner", also=F.col("turn") > F.col("since"))
        .groupBy(*DAY_KEY, "since")
        .agg(F.min("turn").alias("turn"))
        .groupBy("turn")
        .agg(F.count("*").alias("deleted_rows"))
    )
    cumulative_delta = F.sum(F.col("inserted_rows") - F.col("deleted_rows")).over(
        Window.partitionBy("stage").orderBy("turn")
    )
    return (
        validated_runs.join(deleted_counts, "turn", "left")
        .fillna(0, "deleted_rows")
        .withColumn(
            "inserted_rows", F.when(is_committed, F.col("batch_rows")).otherwise(0)
        )
        .withColumn("table_rows", cumulative_delta)
        .withColumn(
            "table_rows",
            F.col("table_rows") + stored.distinct().groupBy().count().scalar(),
        )
        .select(
            "run_id",
            "outcome",
            "cities",
            "batch_rows",
            "forecast_rows",
            "deleted_rows",
            "inserted_rows",
            "table_rows",
        )
    )


def compute_pending_changes(raw: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the `changes` that loading `rows` (with load metadata) would make, comparing only their date ranges."""
    joiner = _CityRangeJoiner(run_ranges(rows), raw, rows)
    return changes(
        get_latest_rows(joiner.join(raw, "left_semi")),
        _drop_superseded_rows(rows, joiner),
    )


def changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the city-days inserted, deleted or updated between snapshots, ignoring load metadata and location."""
    change_type = first_matching_label(
        {
            "insert": F.col("old").isNull(),
            "delete": F.col("new").isNull(),
            "update": F.lit(True),
        }
    )
    output_cols = ("temp_mean_c", "precipitation_mm", "is_forecast")
    return diff_snapshots(old, new, DAY_KEY, READINGS).select(
        *DAY_KEY,
        change_type.alias("change"),
        *[
            F.col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in output_cols
            for side in ("old", "new")
        ],
    )


def _rejection_conditions() -> dict[str, Column]:
    """Map each rejection reason to its predicate. Parquet does not enforce length or NOT NULL constraints."""
    latitude, longitude = (
        F.col(name).try_cast(COORDINATE) for name in ("latitude", "longitude")
    )
    return {
        "too_long": has_long_name(),
        "missing_value": F.expr("city IS NULL OR date IS NULL OR is_forecast IS NULL"),
        "bad_coordinate": latitude.isNull() | longitude.isNull(),
    }


def _get_committable_records(
    batches: DataFrame, validated_runs: DataFrame
) -> DataFrame:
    return batches.join(
        broadcast_if_small(validated_runs.filter(F.col("outcome") == COMMITTED)),
        "run_id",
    )


def _load_order() -> Column:
    return F.struct("loaded_at", "load_run_id")


def _drop_superseded_rows(rows: DataFrame, joiner: _CityRangeJoiner) -> DataFrame:
    return joiner.join(rows, "left_anti", also=F.col("load_order") > _load_order())


class _CityRangeJoiner:
    """Prepares date ranges once for range joins with `tables` that may be skewed by city.

    Ranges are recent, so most rows predate them and are filtered out at the scan. The ranges are broadcast
    if their total month count is small; otherwise a single sketch finds the hot cities across all tables.
    """

    def __init__(self, ranges: DataFrame, *tables: DataFrame) -> None:
        months = F.sum(month_index("last_date") - month_index("first_date") + 1)
        min_date, max_date, num_months = ranges.agg(
            F.min("first_date"), F.max("last_date"), F.coalesce(months, F.lit(0))
        ).first()
        self._in_reach = (
            F.col("date").between(min_date, max_date) if min_date else F.lit(False)
        )
        if num_months <= MAX_BROADCAST_MONTHS:
            self._ranges, self._hot = F.broadcast(ranges), []
        else:
            cities = reduce(
                DataFrame.union,
                (df.filter(self._in_reach).select("city") for df in tables),
            )
            self._ranges = ranges
            self._hot = find_hot_key_hashes(cities, ["city"])

    def join(self, rows: DataFrame, how: str, also: Column | None = None) -> DataFrame:
        """Apply `join_ranges` by city to the rows within the overall date bounds of the ranges."""
        range_join = partial(join_ranges, keys=["city"], how=how, also=also)
        return join_skewed(
            rows.filter(self._in_reach), self._ranges, ["city"], range_join, self._hot
        )

    def uncovered(self, rows: DataFrame) -> DataFrame:
        """Return the rows not covered by any range for their city."""
        return self.join(rows, "left_anti").unionByName(
            rows.filter(~self._in_reach | F.isnull("date"))
        )
