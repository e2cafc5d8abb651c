"""Detection of dry, warm and cold spells, with their start and end dates."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.values import first_matching_label
from skyledger.plans.metrics import is_observed
from skyledger.plans.staging import CITY_DAYS

THRESHOLDS_MM = (Decimal("0.1"), Decimal("1.0"), Decimal("2.5"), Decimal("10.0"))


def classify_anomaly(min_zscore: float) -> Column:
    """Label a metrics row 'warm' or 'cold' if its absolute z-score is at least `min_zscore`, otherwise null."""
    zscore = F.col("temp_anomaly_zscore")
    return first_matching_label(
        {"warm": zscore >= min_zscore, "cold": zscore <= -min_zscore}
    )


def find_dry_spells(staged_df: DataFrame) -> DataFrame:
    """Return each dry spell with its date range, dry and unknown day counts, and the wet day that ended it."""
    is_dry = ~F.col("is_wet_day")
    start = F.min(F.when(is_dry, F.col("date")))
    end = F.max(F.when(is_dry, F.col("date")))
    # Count only preceding wet days so that each wet day is grouped with the spell it ends.
    spell_id = F.count_if("is_wet_day").over(CITY_DAYS.earlier())
    return (
        staged_df.withColumn("stretch", spell_id)
        .groupBy("city", "stretch")
        .agg(
            start.alias("start_date"),
            end.alias("end_date"),
            F.count_if(is_dry).alias("dry_days"),
            F.count_if(is_dry & F.col("is_forecast")).alias("forecast_dry_days"),
            (F.datediff(end, start) + 1 - F.count_if(is_dry)).alias("unknown_days"),
            F.max(F.when(~is_dry, F.col("date"))).alias("ended_on"),
        )
        .filter(F.col("dry_days") > 0)
        .drop("stretch")
    )


def find_temperature_spells(
    metrics_df: DataFrame, min_zscore: float = 1.5, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive observed days that were all anomalously warm or all anomalously cold."""
    anomalies_df = (
        metrics_df.filter(is_observed())
        .withColumn("kind", classify_anomaly(min_zscore))
        .dropna(subset="kind")
    )
    peak = F.when(F.col("kind") == "warm", F.max("temp_anomaly_c")).otherwise(
        F.min("temp_anomaly_c")
    )
    aggregates = [
        F.avg("temp_anomaly_c").alias("mean_anomaly_c"),
        peak.alias("peak_anomaly_c"),
    ]
    return (
        CITY_DAYS.runs(anomalies_df, ["kind"], *aggregates, bridge_gaps=False)
        .withColumnRenamed("length", "days")
        .filter(F.col("days") >= min_days)
        .select(
            "city",
            "start_date",
            "end_date",
            "kind",
            "days",
            "mean_anomaly_c",
            "peak_anomaly_c",
        )
    )


def compute_threshold_sensitivity(
    staged_df: DataFrame, thresholds_mm: Sequence[Decimal] = THRESHOLDS_MM
) -> DataFrame:
    """Compute each city's observed wet days and dry spells for several wet-day thresholds, using a single sort."""
    observed_mm = F.when(~F.col("is_forecast"), F.col("precipitation_mm"))

    def apply_threshold(threshold: Decimal) -> Column:
        is_wet = observed_mm >= float(threshold)
        spell_id = F.count_if(is_wet).over(CITY_DAYS.so_far())
        return F.struct(
            F.lit(threshold).alias("threshold_mm"),
            is_wet.alias("wet"),
            spell_id.alias("stretch"),
        )

    return (
        staged_df.select(
            "city", F.array(*map(apply_threshold, thresholds_mm)).alias("readings")
        )
        .select("city", F.inline_outer("readings"))
        .groupBy("city", "threshold_mm", "stretch")
        .agg(F.count("wet").alias("known"), F.count_if(~F.col("wet")).alias("dry"))
        .groupBy("city", "threshold_mm")
        .agg(
            F.sum("known").alias("known_days"),
            F.max("stretch").alias("wet_days"),
            F.count_if(F.col("dry") > 0).alias("dry_spells"),
            F.max("dry").alias("longest_dry_spell_days"),
        )
    )
