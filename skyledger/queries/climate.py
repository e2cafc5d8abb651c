"""Queries for regional weather and each city's long-term climate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.blocks import estimate_task_count
from skyledger.plans import climate, indices, regions
from skyledger.plans.metrics import build_daily_calendar, get_reported_days
from skyledger.plans.staging import get_latest_rows_by_month, derive_staging_columns
from skyledger.queries.inputs import read_reported_metrics, read_staged_days
from skyledger.session import SHORT_ROW_SETTINGS, using_settings
from skyledger.sources.inputs import read_input


def neighbour_gap_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing day's temperature from up to three cities observed within 50 km."""
    return regions.impute_missing_temperatures(
        build_daily_calendar(read_staged_days(spark, data_dir))
    )


def dry_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities in a dry spell of at least a week into connected regions."""
    return regions.find_dry_regions(read_reported_metrics(spark, data_dir))


def heavy_rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster heavy precipitation across neighbouring cities and consecutive days into events."""
    raw_df = read_input(spark, data_dir, "weather_daily")
    staged_df = derive_staging_columns(get_latest_rows_by_month(raw_df)).repartition(
        estimate_task_count(spark, raw_df.count()), "city"
    )
    with using_settings(spark, SHORT_ROW_SETTINGS):
        return regions.find_rain_systems(get_reported_days(staged_df))


def clipped_temperature_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly temperature normals per city, robust to outliers."""
    return climate.compute_clipped_normals(read_staged_days(spark, data_dir))


def seasonal_normal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an annual temperature curve for each city with at least 365 observed days."""
    return climate.fit_seasonal_model(read_staged_days(spark, data_dir))


def category_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast weather category probabilities for the next seven days from each city's day-to-day transitions."""
    return climate.forecast_categories(
        read_staged_days(spark, data_dir), read_input(spark, data_dir, "weather_codes")
    )


def annual_climate_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's annual frost, ice and summer days, tropical nights, wet spells and heavy precipitation."""
    return indices.compute_annual_indices(read_staged_days(spark, data_dir))


def temperature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's long-term temperature trend, robust to seasonality, gaps and outliers."""
    return indices.compute_temperature_trends(read_staged_days(spark, data_dir))
