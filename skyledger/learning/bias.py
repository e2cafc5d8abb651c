"""Per-city bias correction for the weather API's temperature forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import join_skewed
from skyledger.sources.warehouse import Warehouse

BIAS_MODEL = "forecast_bias_model"
# Number of pseudo-observations used to shrink each city's bias towards the global bias.
PRIOR_PAIRS = 3
MAX_ERROR_C = 10.0


def train_bias(
    warehouse: Warehouse, pairs_df: DataFrame, max_error_c: float = MAX_ERROR_C
) -> None:
    """Estimate and save `bias_c` per city, plus a null-city fallback row with the global bias for unseen cities.

    Errors are clipped to +/-`max_error_c`, since larger ones indicate a faulty reading rather than bias.
    """
    clipped_error = F.greatest(
        F.least("temp_error_c", F.lit(max_error_c)), F.lit(-max_error_c)
    )
    valid_df = pairs_df.filter(F.col("temp_error_c").isNotNull())
    city_errors_df = valid_df.groupBy("city").agg(
        F.sum(clipped_error).alias("total"), F.count("*").alias("pairs")
    )
    global_bias_df = city_errors_df.agg(
        F.coalesce(F.sum("total") / F.sum("pairs"), F.lit(0.0)).alias("bias_c")
    )
    smoothed_bias = (F.col("total") + global_bias_df.scalar() * PRIOR_PAIRS) / (
        F.col("pairs") + PRIOR_PAIRS
    )
    warehouse.publish(
        BIAS_MODEL,
        city_errors_df.select("city", smoothed_bias.alias("bias_c")).unionByName(
            global_bias_df, True
        ),
    )


def correct_forecasts(warehouse: Warehouse, forecasts_df: DataFrame) -> DataFrame:
    """Add `corrected_temp_c` using the saved model. The model has one row per city, so it is applied with a join."""
    model_df = warehouse.read(BIAS_MODEL)
    global_bias = model_df.filter(F.col("city").isNull()).first().bias_c
    corrected_temp = F.col("forecast_temp_c") - F.coalesce("bias_c", F.lit(global_bias))
    with_bias_df = join_skewed(forecasts_df, model_df, ["city"], "left")
    return with_bias_df.select(
        *forecasts_df.columns, corrected_temp.alias("corrected_temp_c")
    )
