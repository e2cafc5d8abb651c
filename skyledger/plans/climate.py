"""Per-city climatology from observed weather: normals, a seasonal model and category transitions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.samples import (
    bind_once,
    sample_stddev,
    sample_mean,
    sigma_clip,
)
from skyledger.functions.values import round2
from skyledger.operators.joins import broadcast_if_small
from skyledger.plans.staging import CITY_DAYS

DAYS_PER_YEAR = 365.25


def compute_clipped_normals(staged: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute the sigma-clipped temperature mean and standard deviation per city and calendar month.

    A group has at most 31 values per year, so it is clipped as an array within one row. This takes a
    single pass over the table regardless of the number of clipping iterations.
    """
    inliers = F.col("clipped.kept")
    return (
        _filter_observed_temperatures(staged)
        .groupBy("city", F.month("date").alias("month"))
        .agg(F.sort_array(F.collect_list("temp_mean_c")).alias("values"))
        .withColumn("clipped", sigma_clip(F.col("values"), num_stddevs))
        .select(
            "city",
            "month",
            F.array_size(inliers).cast("long").alias("kept_days"),
            (F.array_size("values") - F.array_size(inliers))
            .cast("long")
            .alias("dropped_days"),
            F.col("clipped.passes").alias("rounds"),
            sample_mean(inliers).alias("normal_c"),
            bind_once(
                sample_mean(inliers), lambda mean: sample_stddev(inliers, mean)
            ).alias("deviation_c"),
        )
        .withColumns({name: round2(name) for name in ("normal_c", "deviation_c")})
    )


def fit_seasonal_model(staged: DataFrame, min_days: int = 365) -> DataFrame:
    """Fit an annual harmonic (level + a * cos + b * sin) to each city's temperatures by least squares.

    The normal equations need only means and covariances, which are aggregated map-side before the shuffle.
    """
    angle = F.unix_date("date") * (2 * math.pi / DAYS_PER_YEAR)
    terms = _filter_observed_temperatures(staged).select(
        "city",
        F.cos(angle).alias("c"),
        F.sin(angle).alias("s"),
        F.col("temp_mean_c").alias("t"),
    )
    moments = terms.groupBy("city").agg(
        F.count("*").alias("days"),
        *[F.avg(term).alias(term) for term in "cst"],
        *[
            F.covar_pop(*pair).alias(pair)
            for pair in ("cc", "cs", "ss", "ct", "st", "tt")
        ],
    )
    return (
        moments.filter(F.col("days") >= min_days)
        .withColumn("cos_c", F.expr("try_divide(ct * ss - st * cs, cc * ss - cs * cs)"))
        .withColumn("sin_c", F.expr("try_divide(st * cc - ct * cs, cc * ss - cs * cs)"))
        .selectExpr(
            "city",
            "days",
            "t - cos_c * c - sin_c * s AS level_c",
            "cos_c",
            "sin_c",
            "hypot(cos_c, sin_c) AS amplitude_c",
            "sqrt(greatest(tt - cos_c * ct - sin_c * st, 0)) AS rmse_c",
        )
    )


def forecast_categories(
    staged: DataFrame, weather_codes: DataFrame, days_ahead: int = 7
) -> DataFrame:
    """Forecast weather category probabilities after each city's last observation using a Markov chain.

    Transitions are estimated from consecutive observed days; a category with no outgoing transitions is
    an absorbing state. There is at most one entry per category pair, so the chain is iterated within one row.
    """

    def append_next_day(distributions: Column, _: Column) -> Column:
        def compute_probability(state: Column) -> Column:
            incoming = F.filter(
                "moves", lambda transition: transition["target"] == state
            )
            current = F.element_at(distributions, -1)
            return F.aggregate(
                incoming,
                F.lit(0.0),
                lambda acc, transition: acc
                + current[transition["origin"]] * transition["chance"],
            )

        return F.concat(
            distributions,
            F.array(
                F.map_from_arrays("states", F.transform("states", compute_probability))
            ),
        )

    initial_distribution = F.map_from_arrays(
        "states",
        F.transform("states", lambda state: (state == F.col("start")).cast("double")),
    )
    forecast = F.aggregate(
        F.sequence(F.lit(1), F.lit(days_ahead)),
        F.array(initial_distribution),
        append_next_day,
    )
    return (
        _build_markov_chains(staged, weather_codes)
        .select(
            "city", "from_date", F.posexplode(forecast).alias("days_ahead", "chances")
        )
        .filter(F.col("days_ahead") > 0)
        .select("*", F.explode("chances").alias("weather_category", "probability"))
        .select("city", "days_ahead", "weather_category", "from_date", "probability")
    )


def _build_markov_chains(staged: DataFrame, weather_codes: DataFrame) -> DataFrame:
    """Return each city's `states`, transition probabilities (`moves`) and initial state (`start`) on `from_date`."""
    city_window = CITY_DAYS.ordered()
    is_consecutive = F.datediff(F.lead("date").over(city_window), "date") == 1
    outgoing_count = F.sum("moves").over(Window.partitionBy("city", "category"))
    has_no_outgoing = F.col("departures") == 0
    transition = F.struct(
        F.col("category").alias("origin"),
        F.coalesce("next_category", "category").alias("target"),
        F.when(has_no_outgoing, 1.0)
        .otherwise(F.col("moves") / F.col("departures"))
        .alias("chance"),
    )
    return (
        staged.filter(~F.col("is_forecast"))
        .join(broadcast_if_small(weather_codes), "weather_code")
        .withColumn(
            "next_category",
            F.when(is_consecutive, F.lead("category").over(city_window)),
        )
        .groupBy("city", "category", "next_category")
        .agg(F.count("next_category").alias("moves"), F.max("date").alias("date"))
        .withColumn("departures", outgoing_count)
        .groupBy("city")
        .agg(
            F.collect_set("category").alias("states"),
            F.sort_array(F.collect_list(transition)).alias("moves"),
            F.max("date").alias("from_date"),
            F.max_by("category", "date").alias("start"),
        )
    )


def _filter_observed_temperatures(staged: DataFrame) -> DataFrame:
    return staged.filter(~F.col("is_forecast") & F.col("temp_mean_c").isNotNull())
