"""Forecast verification: accuracy, skill and revision statistics from the version history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import utc_date
from skyledger.functions.values import finite_or_null, round2
from skyledger.operators.joins import join_skewed, disable_broadcast
from skyledger.operators.ranking import with_rank
from skyledger.operators.timeline import Timeline
from skyledger.plans.staging import WET_DAY_MM
from skyledger.session import materialize


def build_forecast_pairs(history_df: DataFrame) -> DataFrame:
    """Pair each forecast version with the latest observed version of its city-day, if the observation is newer.

    Errors are forecast minus observed. Lead time is measured from the forecast's UTC issue date.
    """
    temp = finite_or_null("temp_mean_c")
    precip = finite_or_null("precipitation_mm")
    observations_df = (
        history_df.filter(~F.col("is_forecast"))
        .groupBy("weather_key")
        .agg(
            F.max("valid_from").alias("observed_at"),
            F.max_by(temp, "valid_from").alias("observed_temp_c"),
            F.max_by(precip, "valid_from").alias("observed_precip_mm"),
        )
    )
    return (
        join_skewed(
            history_df.filter("is_forecast"),
            disable_broadcast(observations_df),
            ["weather_key"],
        )
        .filter(F.col("valid_from") < F.col("observed_at"))
        .select(
            "weather_key",
            F.col("valid_from").alias("issued_at"),
            "city",
            "date",
            F.datediff("date", utc_date("valid_from")).alias("lead_days"),
            temp.alias("forecast_temp_c"),
            "observed_temp_c",
            (temp - F.col("observed_temp_c")).alias("temp_error_c"),
            precip.alias("forecast_precip_mm"),
            "observed_precip_mm",
            (precip - F.col("observed_precip_mm")).alias("precip_error_mm"),
        )
    )


def build_temperature_pairs(history_df: DataFrame) -> DataFrame:
    """Return the rows of `build_forecast_pairs` that have both a forecast and an observed temperature."""
    return build_forecast_pairs(history_df).filter(F.col("temp_error_c").isNotNull())


def compute_accuracy_by_lead(pairs_df: DataFrame) -> DataFrame:
    """Compute the bias, MAE and RMSE of temperature and precipitation per lead time."""

    def error_metrics(measure: str, unit: str) -> list[Column]:
        error = F.col(f"{measure}_error_{unit}")
        return [
            F.count(error).alias(f"{measure}_pairs"),
            F.avg(error).alias(f"{measure}_bias_{unit}"),
            F.avg(F.abs(error)).alias(f"{measure}_mae_{unit}"),
            F.sqrt(F.avg(error * error)).alias(f"{measure}_rmse_{unit}"),
        ]

    return pairs_df.groupBy("lead_days").agg(
        F.count("*").alias("pairs"),
        *error_metrics("temp", "c"),
        *error_metrics("precip", "mm"),
    )


def rank_cities_by_accuracy(pairs_df: DataFrame) -> DataFrame:
    """Rank cities by mean absolute error over the output of `build_temperature_pairs`. Ties share a rank."""
    accuracy_df = pairs_df.groupBy("city").agg(
        F.count("*").alias("pairs"),
        F.count_distinct("date").alias("days"),
        round2(F.avg("temp_error_c")).alias("temp_bias_c"),
        round2(F.avg(F.abs("temp_error_c"))).alias("temp_mae_c"),
    )
    return with_rank(
        materialize(accuracy_df, "city-accuracy"), "temp_mae_c", "accuracy_rank"
    )


def compute_wet_day_skill(
    pairs_df: DataFrame, wet_day_mm: float = WET_DAY_MM
) -> DataFrame:
    """Compute the wet-day contingency table, detection rate, false alarm ratio and threat score per lead time."""
    forecast_wet = F.col("forecast_precip_mm") >= wet_day_mm
    observed_wet = F.col("observed_precip_mm") >= wet_day_mm
    hits = F.count_if(forecast_wet & observed_wet)
    misses = F.count_if(~forecast_wet & observed_wet)
    false_alarms = F.count_if(forecast_wet & ~observed_wet)
    return (
        pairs_df.dropna(subset=["forecast_precip_mm", "observed_precip_mm"])
        .groupBy("lead_days")
        .agg(
            hits.alias("hits"),
            misses.alias("misses"),
            false_alarms.alias("false_alarms"),
            F.count_if(~forecast_wet & ~observed_wet).alias("correct_dry"),
            F.try_divide(hits, hits + misses).alias("detection_rate"),
            F.try_divide(false_alarms, hits + false_alarms).alias("false_alarm_ratio"),
            F.try_divide(hits, hits + misses + false_alarms).alias("threat_score"),
        )
    )


def compute_skill_vs_persistence(history_df: DataFrame) -> DataFrame:
    """Compute skill per lead time against a persistence baseline: the latest earlier day observed as of issue time."""
    forecasts_df = build_temperature_pairs(history_df).select(
        "city",
        "date",
        F.col("issued_at").alias("valid_from"),
        "lead_days",
        "observed_temp_c",
        "temp_error_c",
    )
    observations_df = history_df.filter(
        ~F.col("is_forecast") & finite_or_null("temp_mean_c").isNotNull()
    ).select(
        "city",
        "valid_from",
        F.struct("date", "valid_from", "weather_key", "temp_mean_c").alias("known"),
    )
    forecast_mae = F.avg(F.abs("temp_error_c"))
    persistence_mae = F.avg(
        F.abs(F.col("known.temp_mean_c") - F.col("observed_temp_c"))
    )
    return (
        Timeline.measure(history_df, ["city"], "valid_from")
        .join_latest_earlier_day(forecasts_df, observations_df, "known")
        .filter(F.col("known").isNotNull())
        .groupBy("lead_days")
        .agg(
            F.count("*").alias("pairs"),
            forecast_mae.alias("forecast_mae_c"),
            persistence_mae.alias("persistence_mae_c"),
            (1 - F.try_divide(forecast_mae, persistence_mae)).alias("skill"),
        )
    )


def summarize_revisions(
    history_df: DataFrame, wet_day_mm: float = WET_DAY_MM
) -> DataFrame:
    """Summarize the count and magnitude of forecast revisions and observation corrections per city."""
    version = F.struct(
        F.col("is_forecast"),
        finite_or_null("temp_mean_c").alias("temp"),
        (finite_or_null("precipitation_mm") >= wet_day_mm).alias("wet"),
    )
    versions_df = history_df.select(
        "weather_key", "city", "valid_from", version.alias("now")
    )
    current, previous = F.col("now"), F.col("before")
    is_revision = previous["is_forecast"] & current["is_forecast"]
    is_correction = ~previous["is_forecast"] & ~current["is_forecast"]
    abs_temp_change = F.abs(current["temp"] - previous["temp"])
    return (
        Timeline.measure(versions_df, ["weather_key"], "valid_from")
        .with_previous(versions_df, current, "before")
        .groupBy("city")
        .agg(
            F.count_distinct("weather_key").alias("day_keys"),
            F.count("*").alias("versions"),
            F.count_if(is_revision).alias("forecast_revisions"),
            F.count_if(previous["is_forecast"] & ~current["is_forecast"]).alias(
                "confirmations"
            ),
            F.count_if(is_correction).alias("corrections"),
            F.count_if(is_revision & (previous["wet"] != current["wet"])).alias(
                "wet_flips"
            ),
            F.avg(F.when(is_revision, abs_temp_change)).alias("mean_forecast_jump_c"),
            F.max(F.when(is_correction, abs_temp_change)).alias("max_correction_c"),
        )
    )
