"""Dashboard queries: charts, outlooks, leaderboards and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.joins import broadcast_if_small
from skyledger.plans import charts, comparisons, reports, summary
from skyledger.plans.metrics import compute_calendar_metrics
from skyledger.plans.staging import CITY_DAYS, stage
from skyledger.queries.inputs import (
    read_calendar_metrics,
    read_reported_metrics,
    read_staged_days,
)
from skyledger.sources.inputs import read_input


def dashboard_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for each chart request, applying its city filter, time range and the 5,000-row limit."""
    spans_df = CITY_DAYS.spans(read_input(spark, data_dir, "weather_daily"))
    ranges_df = charts.resolve_request_ranges(
        read_input(spark, data_dir, "chart_requests"), spans_df
    )
    return charts.get_chart_points(
        ranges_df, _compute_metrics_for_cities(ranges_df.select("city"), data_dir)
    )


def weekly_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the five chart series of all cities to weekly values, for long time ranges."""
    return charts.build_weekly_series(read_calendar_metrics(spark, data_dir))


def compare_requested_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the temperature difference, anomaly correlation and shared wet days of city pairs viewed together."""
    requests_df = read_input(spark, data_dir, "chart_requests")
    cities_df = requests_df.select(F.explode("cities").alias("city"))
    return comparisons.compare_pairs(
        comparisons.count_requested_pairs(requests_df),
        _compute_metrics_for_cities(cities_df, data_dir),
    )


def forecast_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the forecast per city, including new cities: temperature, anomaly, precipitation and next wet day."""
    return summary.forecast_outlook(read_reported_metrics(spark, data_dir))


def city_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten hottest, coldest, wettest, driest and most anomalously warm cities."""
    return summary.leaderboards(
        summary.city_summary(read_reported_metrics(spark, data_dir))
    )


def monthly_climate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate observed weather by city and month, with year and city subtotals and a grand total."""
    return reports.build_climate_rollup(read_reported_metrics(spark, data_dir))


def weather_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's distribution of observed days by weather category and flag the most common category."""
    return reports.compute_category_distribution(
        read_staged_days(spark, data_dir), read_input(spark, data_dir, "weather_codes")
    )


def top_anomalies_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five cities with the largest absolute temperature z-score on each date."""
    return reports.find_top_anomalies(read_reported_metrics(spark, data_dir))


def grid_cell_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the chart measures by one-degree grid cell and day, for when there are too many cities to plot."""
    return reports.aggregate_by_grid_cell(read_reported_metrics(spark, data_dir))


def _compute_metrics_for_cities(cities: DataFrame, data_dir: str) -> DataFrame:
    """Compute daily metrics for the given cities, filtering before any window is evaluated."""
    raw_df = read_input(cities.sparkSession, data_dir, "weather_daily")
    return compute_calendar_metrics(
        stage(raw_df.join(broadcast_if_small(cities.distinct()), "city", "left_semi"))
    )
