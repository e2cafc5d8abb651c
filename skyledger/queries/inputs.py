"""Derived inputs shared by several queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.load import repair
from skyledger.plans.metrics import compute_calendar_metrics, compute_reported_metrics
from skyledger.plans.registry import get_valid_cities
from skyledger.plans.runs import waiting_runs
from skyledger.plans.staging import nullify_readings_after, stage, stage_by_city
from skyledger.schemas import READINGS
from skyledger.sources.inputs import read_input
from skyledger.sources.warehouse import Warehouse

# Use a fixed default snapshot time instead of the current time so that queries are deterministic.
SNAPSHOT_TIME = datetime(2026, 6, 30, 18, tzinfo=UTC)


def read_staged_days(
    spark: SparkSession, data_dir: str, last_needed: str = READINGS[-1]
) -> DataFrame:
    """Return the staging model of `weather_daily`, with the reading columns after `last_needed` set to null."""
    return stage(
        nullify_readings_after(
            read_input(spark, data_dir, "weather_daily"), last_needed
        )
    )


def read_staged_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `read_staged_days`, but partitioned by city for window functions, with the task count based on row count."""
    return stage_by_city(read_input(spark, data_dir, "weather_daily"))


def read_calendar_metrics(
    spark: SparkSession, data_dir: str, last_needed: str = READINGS[-1]
) -> DataFrame:
    """Return unlabelled daily metrics for every calendar day, using the reading columns up to `last_needed`."""
    return compute_calendar_metrics(read_staged_days(spark, data_dir, last_needed))


def read_reported_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unlabelled daily metrics, excluding missing days."""
    return compute_reported_metrics(read_staged_days(spark, data_dir))


def read_valid_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid entries of `city_registry`."""
    return get_valid_cities(read_input(spark, data_dir, "city_registry"))


def read_runs_at_stage(
    spark: SparkSession, data_dir: str, stage_name: str
) -> DataFrame:
    """Return the `load_runs` pending at the given stage."""
    return waiting_runs(read_input(spark, data_dir, "load_runs"), stage_name)


def create_deduplicated_warehouse(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> Warehouse:
    """Create a warehouse whose raw table is `weather_daily` deduplicated by city and date."""
    warehouse = Warehouse.scratch(spark, namespace)
    repair(warehouse.raw, read_input(spark, data_dir, "weather_daily"))
    return warehouse


def seed_history(warehouse: Warehouse, data_dir: str) -> Warehouse:
    """Create the warehouse's history table from `weather_history` if it does not exist yet."""
    warehouse.history.create_if_absent(
        read_input(warehouse.spark, data_dir, "weather_history")
    )
    return warehouse
