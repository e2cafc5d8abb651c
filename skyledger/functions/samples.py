"""Sample statistics over array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keeps values that are exactly on the clipping threshold, regardless of floating-point error.
_LIMIT_TOLERANCE = 1e-12


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def sample_mean(values: Column) -> Column:
    """Return the mean of a non-empty array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / F.array_size(
        values
    )


def sample_stddev(values: Column, mean: Column) -> Column:
    """Return the sample standard deviation, or null for a single value. Bind `mean` with `bind_once` first."""
    sum_of_squares = F.aggregate(
        values, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
    )
    return F.sqrt(F.try_divide(sum_of_squares, F.array_size(values) - 1))


def sigma_clip(values: Column, num_stddevs: float) -> Column:
    """Iteratively drop values more than `num_stddevs` standard deviations from the mean, until convergence.

    Returns a struct with the remaining values (`kept`) and the number of iterations that dropped any (`passes`).
    """

    def drop_outliers(sample: Column, mean: Column) -> Column:
        threshold_expr = sample_stddev(sample, mean) * (
            num_stddevs * (1 + _LIMIT_TOLERANCE)
        )
        return bind_once(
            threshold_expr,
            lambda threshold: F.filter(
                sample, lambda x: threshold.isNull() | (F.abs(x - mean) <= threshold)
            ),
        )

    def build_state(inliers: Column, passes: Column, converged: Column) -> Column:
        return F.struct(
            inliers.alias("kept"), passes.alias("passes"), converged.alias("settled")
        )

    def clip_once(state: Column, _: Column) -> Column:
        def update_state(inliers: Column) -> Column:
            converged = F.array_size(inliers) == F.array_size(state["kept"])
            return build_state(
                inliers, state["passes"] + (~converged).cast("int"), converged
            )

        inliers_expr = bind_once(
            sample_mean(state["kept"]), lambda mean: drop_outliers(state["kept"], mean)
        )
        return F.when(state["settled"], state).otherwise(
            bind_once(inliers_expr, update_state)
        )

    # Every iteration but the last drops a value, so one iteration per element guarantees convergence.
    return F.aggregate(values, build_state(values, F.lit(0), F.lit(False)), clip_once)
