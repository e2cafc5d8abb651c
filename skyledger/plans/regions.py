"""Spatial analysis across neighbouring cities: gap imputation, dry regions and heavy-rain systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.clusters import with_cluster_id
from skyledger.operators.joins import join_skewed
from skyledger.operators.nearest import find_nearest_within_radius
from skyledger.plans.summary import with_last_observed_date
from skyledger.schemas import DAY_KEY
from skyledger.session import materialize

NEIGHBOUR_RADIUS_KM = 50.0


def impute_missing_temperatures(
    calendar_df: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM, k: int = 3
) -> DataFrame:
    """Impute each missing day's temperature as the mean of up to `k` nearest cities observed on that date."""
    is_missing = F.col("is_missing_day")
    filtered_df = calendar_df.filter(
        is_missing | (~F.col("is_forecast") & F.col("temp_mean_c").isNotNull())
    )
    daily_df = materialize(
        filtered_df.select(
            *DAY_KEY, "latitude", "longitude", "temp_mean_c", is_missing
        ),
        "placed-days",
    )
    gaps_df = daily_df.filter(is_missing)
    nearest_df = find_nearest_within_radius(
        gaps_df,
        daily_df.filter(~is_missing).drop("is_missing_day"),
        "city",
        radius_km,
        k,
    )
    estimates_df = nearest_df.groupBy(*DAY_KEY).agg(
        F.max("position").alias("donors"),
        F.min_by("donor.city", "position").alias("nearest_donor"),
        F.avg("donor.temp_mean_c").alias("estimated_temp_c"),
    )
    return (
        gaps_df.select(*DAY_KEY)
        .join(estimates_df, list(DAY_KEY), "left")
        .fillna(0, "donors")
    )


def find_dry_regions(
    metrics_df: DataFrame, min_dry_days: int = 7, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Cluster cities in a dry spell on their last observed day into regions (connected components of neighbours).

    Each region is named after its first city in sort order. Cities that are not dry never connect two regions.
    """
    spell_length = F.col("dry_spell_length_days")
    latest_df = with_last_observed_date(metrics_df).filter(
        F.col("date") == F.col("last_observed_date")
    )
    dry_df = latest_df.filter(spell_length >= min_dry_days).withColumn(
        "current_dry_spell_days", spell_length
    )
    clustered_df = with_cluster_id(
        dry_df.select("city", "latitude", "longitude", "current_dry_spell_days"),
        radius_km,
    )
    regions_df = clustered_df.groupBy("cluster").agg(
        F.min("city").alias("region"), F.count("*").alias("region_cities")
    )
    joined_df = join_skewed(clustered_df, regions_df, ["cluster"])
    return joined_df.select("city", "region", "region_cities", "current_dry_spell_days")


def find_rain_systems(
    daily_df: DataFrame,
    min_precip_mm: float = 10.0,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
) -> DataFrame:
    """Cluster observed heavy-rain days that are adjacent in space and time, returning one row per rain system."""
    heavy_rain_df = daily_df.filter(
        ~F.col("is_forecast") & (F.col("precipitation_mm") >= min_precip_mm)
    )
    points_df = heavy_rain_df.select(
        *DAY_KEY, "latitude", "longitude", "precipitation_mm"
    )
    clustered_df = with_cluster_id(points_df, radius_km, day=F.unix_date("date"))
    return (
        clustered_df.groupBy("cluster")
        .agg(
            F.min("date").alias("start_date"),
            F.min(F.struct("date", "city"))["city"].alias("first_city"),
            F.max("date").alias("end_date"),
            F.count_distinct("city").alias("cities"),
            F.count("*").alias("city_days"),
            F.max("precipitation_mm").alias("max_precip_mm"),
        )
        .drop("cluster")
    )
