"""Daily metrics: moving averages, temperature anomaly, rolling precipitation and dry spells.

Windows use calendar-day ranges, so results are the same with or without placeholder rows for
missing days. They include forecasts, ignore nulls, and return null until the city's series
spans the full window. Spark prunes any window columns that the caller does not select.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import format_year_month, weather_key
from skyledger.functions.values import round2
from skyledger.operators.joins import broadcast_if_small
from skyledger.plans.staging import CITY_DAYS
from skyledger.schemas import METRICS_SCHEMA, LOCATION_COLUMNS

WEEK_DAYS = 7
MONTH_DAYS = 30
MIN_MONTH_VALUES = 20


def is_observed() -> Column:
    """Return a predicate for metrics rows that are neither forecasts nor missing days."""
    return ~F.col("is_forecast") & ~F.col("is_missing_day")


def get_reported_days(staged_df: DataFrame) -> DataFrame:
    """Return the daily calendar without missing days, avoiding the cost of gap filling.

    All rows of a city get the same location: the per-column maximum of latitude, longitude and timezone.
    """
    location_exprs = {
        name: F.max(name).over(CITY_DAYS.whole()) for name in LOCATION_COLUMNS
    }
    return staged_df.withColumns(
        {**location_exprs, "is_missing_day": F.lit(False)}
    ).drop("loaded_at")


def build_daily_calendar(staged_df: DataFrame) -> DataFrame:
    """Build one row per city and calendar day from the city's first to last date, without interpolation."""
    return CITY_DAYS.fill_gaps(
        get_reported_days(staged_df), "is_missing_day", carry=LOCATION_COLUMNS
    ).withColumns(
        {
            "weather_key": weather_key(),
            "is_forecast": F.coalesce("is_forecast", F.lit(False)),
        }
    )


def with_metrics(
    df: DataFrame,
    min_values: int = MIN_MONTH_VALUES,
    day_number: Column | None = None,
    as_of_col: str | None = None,
) -> DataFrame:
    """Add all window metrics, computing them from unrounded values and rounding the results.

    The 30-day mean and the baseline require `min_values` temperatures. The baseline covers the preceding
    30 days, excluding the current day; with zero variance it yields an anomaly but a null z-score. Unknown days
    pause a dry spell: dry, unknown, dry gives 1, null, 2. Pass `day_number` if `df` holds only part of each
    series. If trailing windows are needed for only one date per city, pass that date's column as `as_of_col`.
    """
    aggregates = _window_aggregates(as_of_col) | {
        "_day": CITY_DAYS.day_number() if day_number is None else day_number
    }
    day = F.col("_day")
    has_full_week = day >= WEEK_DAYS
    has_full_month = day >= MONTH_DAYS
    has_min_values = F.col("values_30d") >= min_values
    has_baseline = (day > MONTH_DAYS) & (F.col("_baseline_values") >= min_values)
    baseline = F.try_divide("_baseline_total", "_baseline_values")
    anomaly = F.col("temp_mean_c") - baseline
    metrics = {
        "temp_mean_c": round2("temp_mean_c"),
        "diurnal_range_c": round2("diurnal_range_c"),
        "temp_mean_ma_7d_c": F.when(
            has_full_week, round2(F.try_divide("_temp_7d", "values_7d"))
        ),
        "temp_mean_ma_30d_c": F.when(
            has_full_month & has_min_values,
            round2(F.try_divide("_temp_30d", "values_30d")),
        ),
        "temp_baseline_30d_c": F.when(has_baseline, round2(baseline)),
        "temp_anomaly_c": F.when(has_baseline, round2(anomaly)),
        "temp_anomaly_zscore": F.when(
            has_baseline, round2(F.try_divide(anomaly, "_baseline_deviation"))
        ),
        "precip_rolling_7d_mm": F.when(has_full_week, round2("_precip_7d")),
        "precip_rolling_30d_mm": F.when(has_full_month, round2("_precip_30d")),
        "wet_days_30d": F.when(has_full_month, F.col("_wet_30d")),
        "dry_spell_length_days": CITY_DAYS.streak(
            ~F.col("is_wet_day"), F.col("_dry_so_far")
        ),
    }
    return (
        df.withColumns(aggregates)
        .withColumns(metrics)
        .drop(*[name for name in aggregates if name.startswith("_")])
    )


def compute_calendar_metrics(
    staged_df: DataFrame, min_values: int = MIN_MONTH_VALUES
) -> DataFrame:
    """Compute the daily metrics for every calendar day, without weather labels."""
    return with_metrics(build_daily_calendar(staged_df), min_values)


def compute_reported_metrics(
    staged_df: DataFrame, min_values: int = MIN_MONTH_VALUES
) -> DataFrame:
    """Compute the non-missing rows of `compute_calendar_metrics` without filling gaps."""
    return with_metrics(get_reported_days(staged_df), min_values)


def with_weather_labels(df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Add the description and category of `weather_code`, or nulls if the code is not in the lookup table."""
    labels_df = codes_df.select(
        "weather_code",
        F.col("description").alias("weather_description"),
        F.col("category").alias("weather_category"),
    )
    return df.join(broadcast_if_small(labels_df), "weather_code", "left")


def build_daily_metrics(
    staged_df: DataFrame, codes_df: DataFrame, min_values: int = MIN_MONTH_VALUES
) -> DataFrame:
    """Build the main table: one row per city and calendar day with readings, labels and window metrics."""
    return with_weather_labels(
        compute_calendar_metrics(staged_df, min_values), codes_df
    ).select(*METRICS_SCHEMA.names)


def summarize_months(metrics_df: DataFrame) -> DataFrame:
    """Return the row, city, missing-day and forecast-day counts and the date range of each calendar month."""
    return metrics_df.groupBy(format_year_month("date").alias("month")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("city").alias("city_count"),
        F.count_if("is_missing_day").alias("missing_days"),
        F.count_if("is_forecast").alias("forecast_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def _window_aggregates(as_of_col: str | None) -> dict[str, Column]:
    """Return the window aggregates for the metrics. In one projection, they need a single pass over each series."""

    def trailing_agg(agg_func: str, col_name: str, days: int, lag: int = 0) -> Column:
        if as_of_col:
            return CITY_DAYS.rolling_on(as_of_col, agg_func, col_name, days, lag)
        rolling = (
            CITY_DAYS.rolling_count
            if agg_func in ("count", "count_if")
            else CITY_DAYS.rolling
        )
        return rolling(f"{agg_func}({col_name})", days, lag)

    cumulative_wet_days = F.count_if("is_wet_day").over(CITY_DAYS.so_far())
    return {
        "values_7d": trailing_agg("count", "temp_mean_c", WEEK_DAYS),
        "_temp_7d": trailing_agg("sum", "temp_mean_c", WEEK_DAYS),
        "_precip_7d": trailing_agg("sum", "precipitation_mm", WEEK_DAYS),
        "values_30d": trailing_agg("count", "temp_mean_c", MONTH_DAYS),
        "_temp_30d": trailing_agg("sum", "temp_mean_c", MONTH_DAYS),
        "_precip_30d": trailing_agg("sum", "precipitation_mm", MONTH_DAYS),
        "_wet_30d": trailing_agg("count_if", "is_wet_day", MONTH_DAYS),
        "_baseline_values": trailing_agg("count", "temp_mean_c", MONTH_DAYS, lag=1),
        "_baseline_total": trailing_agg("sum", "temp_mean_c", MONTH_DAYS, lag=1),
        "_baseline_deviation": trailing_agg(
            "stddev_samp", "temp_mean_c", MONTH_DAYS, lag=1
        ),
        "wet_day_group": cumulative_wet_days,
        "_dry_so_far": F.count("is_wet_day").over(CITY_DAYS.so_far())
        - cumulative_wet_days,
    }
