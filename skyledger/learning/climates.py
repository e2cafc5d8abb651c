"""K-means clustering of cities into climate types."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.values import finite_or_null
from skyledger.sources.warehouse import Warehouse

CLIMATE_MODEL = "climate_model"
FEATURES = ("avg_temp_c", "temp_deviation_c", "wet_share")
KMEANS_RESTARTS = 3
MAX_ITERATIONS = 300
# A standard deviation across cities below this is floating-point noise, so the feature is treated as constant.
CONSTANT_FEATURE_THRESHOLD = 1e-9


def climate_features(staged_df: DataFrame, min_days: int = 30) -> DataFrame:
    """Compute temperature mean, stddev and wet-day fraction per city with at least `min_days` complete observations."""
    return (
        staged_df.filter(~F.col("is_forecast"))
        .dropna(subset=["temp_mean_c", "is_wet_day"])
        .groupBy("city")
        .agg(
            F.count("*").alias("days"),
            F.avg("temp_mean_c").alias("avg_temp_c"),
            F.stddev_samp("temp_mean_c").alias("temp_deviation_c"),
            F.avg(F.col("is_wet_day").cast("double")).alias("wet_share"),
        )
        .filter(F.col("days") >= min_days)
        .drop("days")
    )


def train_climate_clusters(
    warehouse: Warehouse, features_df: DataFrame, num_clusters: int = 5
) -> None:
    """Fit k-means with several restarts, and save the scaling parameters and the best fit's scaled `centres`.

    Features are max-abs scaled before standardization so that extreme values cannot overflow the variance.
    """
    max_abs_values = [
        value or 1.0
        for value in features_df.agg(
            *(F.max(F.abs(finite_or_null(name))) for name in FEATURES)
        ).first()
    ]
    scaled_features = _max_abs_scale(max_abs_values)
    means, stddevs = features_df.agg(
        F.array(*map(F.avg, scaled_features)),
        F.array(*map(F.stddev_pop, scaled_features)),
    ).first()
    means = [mean or 0.0 for mean in means]
    scales = [
        1 / stddev if (stddev or 0.0) * max_abs > CONSTANT_FEATURE_THRESHOLD else 0.0
        for stddev, max_abs in zip(stddevs, max_abs_values)
    ]
    centroids = [[0.0] * len(FEATURES)]
    if any(scales):
        vectors_df = features_df.select(
            array_to_vector(
                F.array(*_standardize_features(max_abs_values, means, scales))
            ).alias("features")
        )
        # One initialization step per cluster yields enough distinct initial centroids, even with few distinct cities.
        kmeans = KMeans(k=num_clusters, initSteps=num_clusters, maxIter=MAX_ITERATIONS)
        fits = [kmeans.setSeed(seed).fit(vectors_df) for seed in range(KMEANS_RESTARTS)]
        centroids = [
            centroid.tolist()
            for centroid in min(
                fits, key=lambda fit: fit.summary.trainingCost
            ).clusterCenters()
        ]
    model = {
        "magnitudes": max_abs_values,
        "means": means,
        "scales": scales,
        "centres": sorted(centroids),
    }
    warehouse.publish_row(
        CLIMATE_MODEL, {name: F.lit(values) for name, values in model.items()}
    )


def assign_climate_clusters(warehouse: Warehouse, features_df: DataFrame) -> DataFrame:
    """Add `cluster`, the index of the nearest saved centroid. Clusters are numbered from coldest to warmest."""
    model = warehouse.read(CLIMATE_MODEL).first()
    scaled_features = _standardize_features(model.magnitudes, model.means, model.scales)
    squared_distances = F.array(
        *[
            sum((value - coord) ** 2 for value, coord in zip(scaled_features, centroid))
            for centroid in model.centres
        ]
    )
    return features_df.withColumn(
        "cluster",
        (F.array_position(squared_distances, F.array_min(squared_distances)) - 1).cast(
            "int"
        ),
    )


def _max_abs_scale(max_abs_values: list[float]) -> list[Column]:
    """Divide each feature by its maximum finite absolute value. Overflowed values map to -1 or 1."""
    return [
        F.coalesce(
            finite_or_null(name) / max_abs, F.when(F.col(name) < 0, -1.0).otherwise(1.0)
        )
        for name, max_abs in zip(FEATURES, max_abs_values)
    ]


def _standardize_features(
    max_abs_values: list[float], means: list[float], scales: list[float]
) -> list[Column]:
    return [
        (feature - mean) * scale
        for feature, mean, scale in zip(_max_abs_scale(max_abs_values), means, scales)
    ]
