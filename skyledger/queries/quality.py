"""Data quality tests that report failures, and profiling queries for the stored series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.blocks import estimate_task_count
from skyledger.plans import profiling, quality
from skyledger.plans.metrics import compute_calendar_metrics
from skyledger.plans.staging import get_latest_rows_by_month, derive_staging_columns
from skyledger.plans.summary import city_summary
from skyledger.queries.inputs import (
    read_calendar_metrics,
    read_reported_metrics,
    read_staged_days,
    read_staged_series,
)
from skyledger.schemas import DAY_KEY
from skyledger.session import materialize
from skyledger.sources.inputs import read_input

NEXT_RUN_DATE = date(2026, 7, 1)


def quality_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 22 data quality tests on the raw table, models and lookup table, and return their failure counts."""
    return quality.run_tests(_build_relations(spark, data_dir))


def failing_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities that would block a snapshot, with their failed tests and failure counts."""
    return quality.failing_cities(_build_relations(spark, data_dir))


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (city, date) keys, which cause a load to fail."""
    return quality.duplicate_keys(read_input(spark, data_dir, "weather_daily"))


def check_temperature_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged days whose minimum temperature exceeds their maximum."""
    invalid_df = read_staged_days(spark, data_dir, last_needed="temp_min_c").filter(
        quality.breaks_temperature_order()
    )
    return invalid_df.select("weather_key", *DAY_KEY, "temp_min_c", "temp_max_c")


def check_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days with negative precipitation or inconsistent rolling totals."""
    invalid_df = read_calendar_metrics(
        spark, data_dir, last_needed="precipitation_mm"
    ).filter(quality.breaks_rainfall())
    return invalid_df.select(
        "weather_key",
        *DAY_KEY,
        "precipitation_mm",
        "precip_rolling_7d_mm",
        "precip_rolling_30d_mm",
    )


def check_dry_spell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wet days with a dry spell and dry days without one. Any result indicates a bug in the model."""
    invalid_df = read_reported_metrics(spark, data_dir).filter(
        quality.breaks_dry_spell()
    )
    return invalid_df.select(
        "weather_key", *DAY_KEY, "is_wet_day", "dry_spell_length_days"
    )


def check_cities_summarized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities that have daily metrics but no summary row."""
    metrics = read_reported_metrics(spark, data_dir)
    return quality.unsummarized_cities(metrics, city_summary(metrics))


def measure_profile_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, NaNs, range and mean for each measure per load run, to trace bad data to its run."""
    return profiling.profile_measures(read_input(spark, data_dir, "weather_daily"))


def unknown_weather_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather codes missing from the lookup table, with occurrence statistics."""
    return profiling.find_unknown_codes(
        read_staged_days(spark, data_dir), read_input(spark, data_dir, "weather_codes")
    )


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's date range, gaps, freshness and stale forecasts never replaced by an observation."""
    return profiling.compute_series_coverage(read_staged_days(spark, data_dir))


def missing_day_ranges(
    spark: SparkSession, data_dir: str, run_date: date = NEXT_RUN_DATE
) -> DataFrame:
    """Return each gap in a city's series and how much of it a fetch on `run_date` can still backfill."""
    return profiling.find_missing_ranges(
        read_input(spark, data_dir, "weather_daily"), run_date
    )


def stuck_temperature_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of a week or more with identical temperatures, which flatten a city's anomaly baseline."""
    return profiling.find_stuck_temperatures(read_staged_series(spark, data_dir))


def _build_relations(spark: SparkSession, data_dir: str) -> quality.Relations:
    """Build the relations under test, materializing the input that several tests share."""
    raw_df = read_input(spark, data_dir, "weather_daily")
    staged_df = derive_staging_columns(
        materialize(get_latest_rows_by_month(raw_df), "latest-days", compact=True)
    )
    metrics = compute_calendar_metrics(
        staged_df.repartition(estimate_task_count(spark, staged_df.count()), "city")
    )
    return quality.Relations(
        raw=raw_df,
        staging=staged_df,
        metrics=metrics,
        summary=city_summary(metrics),
        codes=read_input(spark, data_dir, "weather_codes"),
    )
