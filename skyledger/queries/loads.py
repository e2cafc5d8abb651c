"""Queries that load pending records into the raw table and audit those loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs import ledger, load
from skyledger.plans import loading
from skyledger.plans.runs import TRANSFORMED
from skyledger.queries.inputs import create_deduplicated_warehouse, read_runs_at_stage
from skyledger.session import materialize
from skyledger.sources.inputs import read_input
from skyledger.sources.warehouse import Warehouse


def dedup_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table deduplicated by city and date, so that loads pass the duplicate key check again."""
    return create_deduplicated_warehouse(spark, data_dir).raw.read()


def conform_and_append_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending records that meet the type and limit constraints to an empty raw table and return it."""
    warehouse = Warehouse.scratch(spark)
    load.append_batches(
        warehouse,
        _read_batches(spark, data_dir),
        read_input(spark, data_dir, "load_runs"),
    )
    return warehouse.raw.read()


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending records that violate the raw table's constraints, with the rejection reason."""
    return loading.conform_batches(
        _read_batches(spark, data_dir), read_input(spark, data_dir, "load_runs")
    )[1]


def replace_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table after overwriting all pending runs' date ranges at once, without validation or deduplication."""
    raw_table = Warehouse.scratch(spark).raw
    existing_df = read_input(spark, data_dir, "weather_daily")
    load.replace_without_gates(
        raw_table,
        _read_batches(spark, data_dir),
        read_input(spark, data_dir, "load_runs"),
        existing_df,
    )
    return raw_table.read()


def load_batches_atomically(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated raw table after each pending run has been atomically committed or rolled back."""
    return _create_loaded_warehouse(spark, data_dir).raw.read()


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated load's results per city: date range and rows deleted and inserted, or the rejection reason."""
    return ledger.read_ledger(_create_loaded_warehouse(spark, data_dir))


def load_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pending run's outcome in the validated load, with its received, deleted and inserted row counts."""
    existing_df = read_input(spark, data_dir, "weather_daily")
    return loading.build_run_report(
        existing_df,
        _read_batches(spark, data_dir),
        _materialize_validated_runs(spark, data_dir),
    )


def load_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each run's load per city: date range, row counts and the duplicate keys that would fail it."""
    return loading.preview_runs(
        read_input(spark, data_dir, "weather_daily"), _read_batches(spark, data_dir)
    )


def load_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net inserts, updates and deletes of the pending loads, by city and date."""
    committable_df = loading.get_committable_rows(
        _read_batches(spark, data_dir), _materialize_validated_runs(spark, data_dir)
    )
    return loading.compute_pending_changes(
        read_input(spark, data_dir, "weather_daily"), committable_df
    )


def _create_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_deduplicated_warehouse(spark, data_dir)
    load.load_runs(
        warehouse,
        _read_batches(spark, data_dir),
        read_runs_at_stage(spark, data_dir, TRANSFORMED),
    )
    return warehouse


def _read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "weather_batches")


def _materialize_validated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    ranges = loading.summarize_batch_ranges(_read_batches(spark, data_dir))
    return materialize(
        loading.validate_runs(ranges, read_runs_at_stage(spark, data_dir, TRANSFORMED)),
        "screened-runs",
    )
