"""Comparisons between cities that users viewed together or that have similar recent anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import join_skewed, disable_broadcast
from skyledger.operators.similarity import find_nearest_neighbours
from skyledger.plans.metrics import MIN_MONTH_VALUES, MONTH_DAYS, is_observed
from skyledger.plans.staging import CITY_DAYS
from skyledger.session import materialize, repartition_for_fanout

# Target number of pairs per replica of a city's series. Each replica has its own salted join key.
PAIRS_PER_COPY = 256
SIDES = ("a", "b")


def count_requested_pairs(requests: DataFrame) -> DataFrame:
    """Count the `requests` for each pair of cities requested together, with `city_a` sorting before `city_b`.

    Identical city lists are exploded once, and long lists are spread across tasks by each pair's first city.
    """
    city_lists = requests.groupBy(
        F.sort_array(F.array_distinct(F.array_compact("cities"))).alias("names")
    ).count()
    remaining_cities = F.slice("names", F.col("index") + 2, F.array_size("names"))
    return (
        repartition_for_fanout(
            city_lists.select("*", F.posexplode("names").alias("index", "city_a"))
        )
        .withColumn("city_b", F.explode(remaining_cities))
        .groupBy("city_a", "city_b")
        .agg(F.sum("count").alias("requests"))
    )


def compare_pairs(pairs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Add shared observed and wet day counts, mean temperature difference and anomaly correlation to each pair.

    Each city's series is collected into one array, and a pair's arrays are aligned within its row.
    This avoids shuffling one row per pair and day. `metrics` must contain every calendar day.
    """
    pairs = materialize(pairs, "city-pairs")
    salt_counts = (
        pairs.select(F.explode(F.array("city_a", "city_b")).alias("city"))
        .groupBy("city")
        .agg(F.ceil(F.count("*") / PAIRS_PER_COPY).alias("copies"))
    )
    salted_series = (
        _collect_series_arrays(metrics)
        .join(salt_counts, "city")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
        .drop("copies")
    )
    joined = pairs
    for side in SIDES:
        joined = join_skewed(
            joined, _suffix_columns(salt_counts, side), [f"city_{side}"]
        )
        joined = joined.withColumn(
            f"copy_{side}", F.pmod(F.xxhash64("city_a", "city_b"), f"copies_{side}")
        )
    for side in SIDES:
        joined = joined.join(
            disable_broadcast(_suffix_columns(salted_series, side)),
            [f"city_{side}", f"copy_{side}"],
            "left",
        )

    a, b = F.col("a"), F.col("b")
    anomalies = (a["temp_anomaly_c"], b["temp_anomaly_c"])
    corr_denominator = F.sqrt(F.regr_sxx(*anomalies) * F.regr_syy(*anomalies))
    return (
        joined.select(
            *pairs.columns,
            F.inline_outer(
                F.arrays_zip(*[_slice_overlap(side).alias(side) for side in SIDES])
            ),
        )
        .groupBy(*pairs.columns)
        .agg(
            F.count_if(a.isNotNull() & b.isNotNull()).alias("shared_days"),
            F.count_if(a["is_wet_day"] & b["is_wet_day"]).alias("both_wet_days"),
            F.avg(a["temp_mean_c"] - b["temp_mean_c"]).alias("mean_temp_gap_c"),
            F.try_divide(F.regr_sxy(*anomalies), corr_denominator).alias(
                "anomaly_correlation"
            ),
        )
    )


def build_anomaly_profiles(
    metrics: DataFrame, days: int = MONTH_DAYS, min_values: int = MIN_MONTH_VALUES
) -> DataFrame:
    """Build a zero-filled vector of each city's observed anomalies for the `days` up to the latest observation overall."""
    observed = metrics.filter(is_observed())
    anomaly_by_age = F.map_from_entries(
        F.collect_list(F.struct("age", "temp_anomaly_c"))
    )
    ages = F.sequence(F.lit(days - 1), F.lit(0))
    profile = F.transform(
        ages, lambda age: F.coalesce(F.col("by_age")[age], F.lit(0.0))
    )
    return (
        observed.withColumn(
            "age", F.datediff(observed.agg(F.max("date")).scalar(), "date")
        )
        .filter((F.col("age") < days) & F.col("temp_anomaly_c").isNotNull())
        .groupBy("city")
        .agg(anomaly_by_age.alias("by_age"))
        .filter(F.size("by_age") >= min_values)
        .select("city", profile.alias("profile"))
    )


def find_similar_cities(metrics: DataFrame, k: int = 5) -> DataFrame:
    """Find each city's `k` approximate nearest neighbours by recent anomaly profile."""
    neighbours = find_nearest_neighbours(
        build_anomaly_profiles(metrics), "city", "profile", k
    )
    return neighbours.select(
        "city", F.col("neighbour").alias("similar_city"), "position", "distance"
    )


def _collect_series_arrays(metrics: DataFrame) -> DataFrame:
    """Collect one array per city with an element for each calendar day of its span (null if not observed)."""
    day = F.when(is_observed(), F.struct("temp_mean_c", "temp_anomaly_c", "is_wet_day"))
    sorted_days = F.sort_array(F.collect_list(F.struct("date", day.alias("day"))))
    return CITY_DAYS.spans(metrics, sorted_days["day"].alias("days"))


def _suffix_columns(df: DataFrame, side: str) -> DataFrame:
    return df.toDF(*[f"{name}_{side}" for name in df.columns])


def _slice_overlap(side: str) -> Column:
    start = F.greatest("first_date_a", "first_date_b")
    end = F.least("last_date_a", "last_date_b")
    length = F.greatest(F.datediff(end, start) + 1, F.lit(0))
    return F.slice(f"days_{side}", F.datediff(start, f"first_date_{side}") + 1, length)
