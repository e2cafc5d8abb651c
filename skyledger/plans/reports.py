"""Reports on observed weather by period, category, date and grid cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.values import first_matching_label
from skyledger.operators.ranking import top_n_per_group
from skyledger.plans.metrics import is_observed, with_weather_labels


def build_climate_rollup(metrics_df: DataFrame) -> DataFrame:
    """Aggregate observed weather by city and month, with year and city subtotals and a grand total.

    Rows are pre-aggregated by month so that the rollup expands monthly rather than daily rows.
    """
    monthly_df = (
        metrics_df.filter(is_observed())
        .groupBy("city", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(
            F.count("*").alias("days"),
            F.count_if("is_wet_day").alias("wet"),
            F.sum("temp_mean_c").alias("temp_total"),
            F.count("temp_mean_c").alias("temp_values"),
            F.max("temp_max_c").alias("warmest"),
            F.min("temp_min_c").alias("coldest"),
            F.sum("precipitation_mm").alias("precipitation"),
            F.max("dry_spell_length_days").alias("dry_spell"),
        )
    )
    # A rollup over empty input returns no rows, so add a placeholder to guarantee a grand total row.
    placeholder_df = metrics_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("days"), F.lit(0).alias("wet")
    )
    levels = {"all": "city", "city": "year", "year": "month"}
    level = F.coalesce(
        first_matching_label(
            {name: F.grouping(column) == 1 for name, column in levels.items()}
        ),
        F.lit("month"),
    )
    totals_df = (
        monthly_df.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup("city", "year", "month")
        .agg(
            F.sum("days").alias("observed_days"),
            F.sum("wet").alias("wet_days"),
            F.try_divide(F.sum("temp_total"), F.sum("temp_values")).alias("avg_temp_c"),
            F.max("warmest").alias("max_temp_c"),
            F.min("coldest").alias("min_temp_c"),
            F.sum("precipitation").alias("total_precip_mm"),
            F.max("dry_spell").alias("longest_dry_spell_days"),
            level.alias("level"),
        )
    )
    return totals_df.filter("observed_days > 0 OR level = 'all'").select(
        "level", *totals_df.columns[:-1]
    )


def compute_category_distribution(
    staged_df: DataFrame, codes_df: DataFrame
) -> DataFrame:
    """Compute each city's distribution of observed days by weather category. Unknown codes get a null category."""
    code_counts_df = (
        staged_df.filter(~F.col("is_forecast")).groupBy("city", "weather_code").count()
    )
    is_unlabelled = F.col("weather_category").isNull()
    rank_window = Window.partitionBy("city").orderBy(
        is_unlabelled, F.desc("days"), "weather_category"
    )
    return (
        with_weather_labels(code_counts_df, codes_df)
        .groupBy("city", "weather_category")
        .agg(F.sum("count").alias("days"))
        .withColumns(
            {
                "share": F.col("days") / F.sum("days").over(Window.partitionBy("city")),
                "is_most_common": ~is_unlabelled
                & (F.row_number().over(rank_window) == 1),
            }
        )
    )


def find_top_anomalies(metrics_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` cities per date, ranked by the absolute z-score of their observed temperature."""
    scored_df = metrics_df.filter(is_observed()).dropna(subset="temp_anomaly_zscore")
    ranked_df = top_n_per_group(
        scored_df, ["date"], [F.abs("temp_anomaly_zscore").desc(), "city"], top_n
    )
    return ranked_df.select(
        "date",
        "position",
        "city",
        "temp_mean_c",
        "temp_anomaly_c",
        "temp_anomaly_zscore",
    )


def aggregate_by_grid_cell(metrics_df: DataFrame) -> DataFrame:
    """Aggregate the chart measures by one-degree grid cell and date, weighting observed cities equally."""
    cell_cols = [
        F.floor(name).cast("int").alias(f"cell_{name}")
        for name in ("latitude", "longitude")
    ]
    return (
        metrics_df.filter(is_observed())
        .groupBy(*cell_cols, "date")
        .agg(
            F.count("*").alias("cities"),
            F.count_if("is_wet_day").alias("wet_cities"),
            F.avg("temp_mean_c").alias("avg_temp_c"),
            F.avg("temp_anomaly_c").alias("avg_anomaly_c"),
            F.max("precip_rolling_7d_mm").alias("max_precip_7d_mm"),
            F.max("dry_spell_length_days").alias("max_dry_spell_days"),
        )
    )
