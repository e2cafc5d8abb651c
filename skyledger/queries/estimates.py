"""Approximate queries with known error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import estimates
from skyledger.plans.comparisons import find_similar_cities
from skyledger.plans.verification import build_forecast_pairs
from skyledger.queries.inputs import read_reported_metrics, read_staged_days
from skyledger.sources.inputs import read_input


def approx_city_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature and precipitation percentiles per city."""
    return estimates.city_percentiles(read_staged_days(spark, data_dir))


def approx_distinct_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct city and city-day counts in the raw table per month, per year and overall."""
    return estimates.distinct_by_period(read_input(spark, data_dir, "weather_daily"))


def approx_heavy_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter cities in the raw table, which indicate a load that appends without deleting."""
    return estimates.heavy_cities(read_input(spark, data_dir, "weather_daily"))


def approx_forecast_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the interval containing 90% of temperature forecast errors per lead time."""
    return estimates.forecast_error_bands(
        build_forecast_pairs(read_input(spark, data_dir, "weather_history"))
    )


def approx_similar_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each city, find the five cities with the most similar recent temperature anomalies, at any distance."""
    return find_similar_cities(read_reported_metrics(spark, data_dir))
