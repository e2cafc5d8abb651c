"""Gap filling, rolling window and spell queries over each city's daily time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.values import round2
from skyledger.operators.rolling import compute_rolling_stats
from skyledger.operators.smoothing import with_exponential_smoothing
from skyledger.plans import spells
from skyledger.plans.metrics import WEEK_DAYS, build_daily_calendar
from skyledger.plans.staging import CITY_DAYS
from skyledger.queries.inputs import (
    read_calendar_metrics,
    read_reported_metrics,
    read_staged_days,
    read_staged_series,
)
from skyledger.schemas import DAY_KEY, METRICS_SCHEMA

ROLLING_SETTINGS = (
    ("wind_speed_max_kmh", 7),
    ("temp_mean_c", 30),
    ("precipitation_hours", 90),
)


def calendar_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily calendar for each city, with missing days flagged."""
    calendar_df = build_daily_calendar(read_staged_days(spark, data_dir))
    return calendar_df.select(
        *[name for name in METRICS_SCHEMA.names if name in calendar_df.columns]
    )


def temperature_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's moving average temperature over 7 and 30 calendar days, null for incomplete windows."""
    average_columns = (
        "values_7d",
        "values_30d",
        "temp_mean_ma_7d_c",
        "temp_mean_ma_30d_c",
    )
    return read_calendar_metrics(spark, data_dir, last_needed="temp_mean_c").select(
        *DAY_KEY, *average_columns
    )


def temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's temperature anomaly relative to the preceding 30 days, in degrees and as a z-score."""
    anomaly_columns = ("temp_baseline_30d_c", "temp_anomaly_c", "temp_anomaly_zscore")
    return read_calendar_metrics(spark, data_dir, last_needed="temp_mean_c").select(
        *DAY_KEY, *anomaly_columns
    )


def rolling_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's rolling precipitation over 7 and 30 calendar days, and its 30-day count of wet days."""
    rolling_columns = ("precip_rolling_7d_mm", "precip_rolling_30d_mm", "wet_days_30d")
    return read_calendar_metrics(
        spark, data_dir, last_needed="precipitation_mm"
    ).select(*DAY_KEY, *rolling_columns)


def dry_spell_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of dry days since the last wet day, per city and date."""
    spell_columns = ("is_wet_day", "wet_day_group", "dry_spell_length_days")
    return read_calendar_metrics(
        spark, data_dir, last_needed="precipitation_mm"
    ).select(*DAY_KEY, *spell_columns)


def rolling_window_stats(
    spark: SparkSession,
    data_dir: str,
    settings: Sequence[tuple[str, int]] = ROLLING_SETTINGS,
) -> DataFrame:
    """Compute the trailing count, sum, mean, min, max and standard deviation for each (measure, days) in `settings`."""
    statistics = compute_rolling_stats(
        build_daily_calendar(read_staged_days(spark, data_dir)), CITY_DAYS, settings
    )
    return statistics.withColumns(
        {name: round2(name) for name in ("total", "mean", "deviation")}
    )


def smoothed_temperature(
    spark: SparkSession, data_dir: str, span_days: int = WEEK_DAYS
) -> DataFrame:
    """Compute each city's exponential moving average temperature with span `span_days`, carried across gaps."""
    calendar_df = build_daily_calendar(
        read_staged_days(spark, data_dir, last_needed="temp_mean_c")
    ).select(*DAY_KEY, "temp_mean_c")
    return with_exponential_smoothing(
        calendar_df, CITY_DAYS, "temp_mean_c", 2 / (span_days + 1), "smoothed_c"
    )


def dry_spell_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dry spell per city, with its dates, its length and the wet day that ended it."""
    return spells.find_dry_spells(read_staged_days(spark, data_dir))


def warm_and_cold_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of three or more consecutive days that were unusually warm or cold for their city."""
    return spells.find_temperature_spells(read_reported_metrics(spark, data_dir))


def wet_threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each city's wet days and dry spells vary with the wet-day threshold."""
    return spells.compute_threshold_sensitivity(read_staged_series(spark, data_dir))
