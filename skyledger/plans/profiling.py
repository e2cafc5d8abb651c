"""Data profiling to identify incomplete, stale or suspect data in the stored series."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.values import finite_or_null
from skyledger.operators.joins import broadcast_if_small
from skyledger.plans.runs import MAX_PAST_DAYS
from skyledger.plans.staging import CITY_DAYS
from skyledger.schemas import DAY_KEY, MEASURES


def profile_measures(raw_df: DataFrame) -> DataFrame:
    """Compute the null count, non-finite count, range and mean of every measure per load run, in one pass."""

    def profile_measure(measure: str) -> Column:
        value = finite_or_null(measure)
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(measure)).alias("null_count"),
            (F.count(measure) - F.count(value)).alias("non_finite_count"),
            F.min(value).alias("minimum"),
            F.max(value).alias("maximum"),
            F.avg(value).alias("mean"),
        )

    profiles_df = raw_df.groupBy("load_run_id").agg(
        F.array(*map(profile_measure, MEASURES)).alias("profiles")
    )
    return profiles_df.select("load_run_id", F.inline_outer("profiles"))


def find_unknown_codes(staged_df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Find weather codes missing from the lookup table, with their day count, city count and date range."""
    return (
        staged_df.dropna(subset="weather_code")
        .join(broadcast_if_small(codes_df), "weather_code", "left_anti")
        .groupBy("weather_code")
        .agg(
            F.count("*").alias("days"),
            F.count_distinct("city").alias("cities"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def compute_series_coverage(staged_df: DataFrame) -> DataFrame:
    """Compute each city's date range, missing days, lag behind the latest observation and stale forecast count."""
    is_forecast = F.col("is_forecast")
    last_observed = F.max(F.when(~is_forecast, F.col("date")))
    calendar_days = (F.datediff(F.max("date"), F.min("date")) + 1).cast("long")
    return CITY_DAYS.spans(
        staged_df.withColumn("newest", staged_df.agg(last_observed).scalar()),
        calendar_days.alias("calendar_days"),
        F.count_if(~is_forecast).alias("observed_days"),
        F.count_if(is_forecast).alias("forecast_days"),
        (calendar_days - F.count("*")).alias("missing_days"),
        last_observed.alias("last_observed_date"),
        F.datediff(F.max("newest"), last_observed).alias("days_behind"),
        F.count_if(is_forecast & (F.datediff("newest", "date") > 1)).alias(
            "stale_forecast_days"
        ),
    )


def find_missing_ranges(
    raw_df: DataFrame, run_date: date, lookback_days: int = MAX_PAST_DAYS
) -> DataFrame:
    """Find the gaps in each city's series and count the days that a fetch on `run_date` can still backfill."""
    backfill_start = F.greatest(
        "gap_start", F.lit(run_date - timedelta(days=lookback_days))
    )
    return CITY_DAYS.gaps(raw_df.select(*DAY_KEY).distinct()).withColumns(
        {
            "days": (F.datediff("gap_end", "gap_start") + 1).cast("long"),
            "refetchable_days": F.greatest(
                F.datediff("gap_end", backfill_start) + 1, F.lit(0)
            ).cast("long"),
        }
    )


def find_stuck_temperatures(staged_df: DataFrame, min_readings: int = 7) -> DataFrame:
    """Find runs of observations with unchanged maximum and minimum temperatures, skipping days missing either."""
    temp_cols = ["temp_max_c", "temp_min_c"]
    runs_df = CITY_DAYS.runs(
        staged_df.filter(~F.col("is_forecast")).dropna(subset=temp_cols),
        temp_cols,
        bridge_gaps=True,
    )
    return runs_df.filter(F.col("length") >= min_readings).select(
        "city", "start_date", "end_date", F.col("length").alias("readings"), *temp_cols
    )
