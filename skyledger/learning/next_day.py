"""Next-day prediction of each city's mean temperature and wet-day probability from the daily metrics.

Each example is keyed by its target date, and its features use only earlier days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.values import finite_or_null
from skyledger.learning.linear import LinearModel, fit_least_squares, fit_logistic
from skyledger.plans.staging import CITY_DAYS
from skyledger.schemas import DAY_KEY
from skyledger.session import materialize
from skyledger.sources.warehouse import Warehouse

TEMPERATURE_MODEL = "next_day_temperature_model"
WET_DAY_MODEL = "wet_day_model"
TEMPERATURE_FEATURES = ("to_month_mean", "to_week_mean", "to_day_before")
WET_DAY_FEATURES = (
    "was_wet",
    "log_precipitation",
    "log_dry_spell",
    "wet_share_log_odds",
)
HALF_WEIGHT_C = 30.0
# Pseudo-counts that smooth the wet-day fraction for cities with little history.
PRIOR_WET_DAYS, PRIOR_DRY_DAYS = 3, 7


def build_temperature_examples(metrics_df: DataFrame) -> DataFrame:
    """Build an example for each observed temperature whose previous day has an observed temperature and a 30-day mean.

    The features capture mean reversion: each is a baseline minus the previous day's temperature.
    """
    temp = F.col("temp_mean_c")
    baselines = (
        F.col("temp_mean_ma_30d_c"),
        F.col("temp_mean_ma_7d_c"),
        _value_at_day_offset(-1, temp),
    )
    features = [
        F.coalesce(baseline - temp, F.lit(0.0)).alias(name)
        for name, baseline in zip(TEMPERATURE_FEATURES, baselines)
    ]
    return (
        metrics_df.withColumn(
            "actual_temp_c",
            _value_at_day_offset(1, F.when(~F.col("is_forecast"), temp)),
        )
        .select("*", *features)
        .filter(~F.col("is_forecast"))
        .dropna(subset=["actual_temp_c", "temp_mean_c", "temp_mean_ma_30d_c"])
        .select(
            "city",
            _next_date(),
            "actual_temp_c",
            temp.alias("previous_temp_c"),
            *TEMPERATURE_FEATURES,
        )
    )


def train_temperature(
    warehouse: Warehouse, examples_df: DataFrame, half_weight_c: float = HALF_WEIGHT_C
) -> None:
    """Fit a model of the day-over-day temperature change on all examples and save it.

    Outliers are downweighted because one faulty reading could dominate a least-squares fit. An example has weight
    0.5 when its largest difference is `half_weight_c`; beyond that, weight decays faster than squared error grows.
    """
    temp_change = F.col("actual_temp_c") - F.col("previous_temp_c")
    differences = {
        "change": temp_change,
        **{name: F.col(name) for name in TEMPERATURE_FEATURES},
    }
    weight = 1 / (
        1 + F.pow(F.greatest(*map(F.abs, differences.values())) / half_weight_c, 4)
    )
    # An overflowed difference has zero weight, but would still propagate NaN into the sums.
    finite_cols = {
        name: F.coalesce(finite_or_null(value), F.lit(0.0))
        for name, value in {**differences, "weight": weight}.items()
    }
    model = fit_least_squares(
        examples_df.withColumns(finite_cols),
        TEMPERATURE_FEATURES,
        F.col("change"),
        "weight",
    )
    model.save(warehouse, TEMPERATURE_MODEL)


def predict_temperature(warehouse: Warehouse, examples_df: DataFrame) -> DataFrame:
    """Score examples with the saved model. An untrained model predicts the previous day's temperature."""
    predicted_temp = (
        F.col("previous_temp_c")
        + LinearModel.load(warehouse, TEMPERATURE_MODEL).score()
    )
    return examples_df.withColumn("predicted_temp_c", predicted_temp).drop(
        *TEMPERATURE_FEATURES
    )


def build_wet_day_examples(metrics_df: DataFrame) -> DataFrame:
    """Build examples from consecutive observed days with non-null `is_wet_day`. Features are rounded to 0.1."""
    is_wet = F.col("is_wet_day")
    cumulative_dry_days = F.count(is_wet).over(CITY_DAYS.so_far()) - F.col(
        "wet_day_group"
    )
    raw_features = (
        is_wet.cast("double"),
        F.log1p(F.greatest("precipitation_mm", F.lit(0.0))),
        F.log1p("dry_spell_length_days"),
        F.log(
            (F.col("wet_day_group") + PRIOR_WET_DAYS)
            / (cumulative_dry_days + PRIOR_DRY_DAYS)
        ),
    )
    features = {
        name: F.rint(value * 10) / 10
        for name, value in zip(WET_DAY_FEATURES, raw_features)
    }
    return (
        metrics_df.withColumns(
            {
                "next_is_wet": _value_at_day_offset(
                    1, F.when(~F.col("is_forecast"), is_wet)
                ),
                **features,
            }
        )
        .filter(~F.col("is_forecast"))
        .dropna(subset=["next_is_wet", "is_wet_day"])
        .select(
            "city",
            _next_date(),
            F.col("next_is_wet").alias("is_wet_day"),
            *WET_DAY_FEATURES,
        )
    )


def train_wet_day(warehouse: Warehouse, examples_df: DataFrame) -> None:
    """Fit and save a logistic model. Identical examples are pre-aggregated so the solver iterates over fewer rows."""
    counts_df = materialize(
        examples_df.groupBy("is_wet_day", *WET_DAY_FEATURES).count(), "wet-day-cells"
    )
    fit_logistic(counts_df, WET_DAY_FEATURES, F.col("is_wet_day"), "count").save(
        warehouse, WET_DAY_MODEL
    )


def predict_wet_day(warehouse: Warehouse, examples_df: DataFrame) -> DataFrame:
    """Score examples with the saved model. An untrained model predicts a probability of 0.5."""
    log_odds = LinearModel.load(warehouse, WET_DAY_MODEL).score()
    return examples_df.select(
        *DAY_KEY, "is_wet_day", (1 / (1 + F.exp(-log_odds))).alias("wet_probability")
    )


def _value_at_day_offset(offset: int, value: Column) -> Column:
    """Return the value on the next (1) or previous (-1) calendar day, or null if that day has no row."""
    window_spec = CITY_DAYS.ordered()
    is_adjacent = F.datediff(F.lead("date", offset).over(window_spec), "date") == offset
    return F.when(is_adjacent, F.lead(value, offset).over(window_spec))


def _next_date() -> Column:
    return F.date_add("date", 1).alias("date")
