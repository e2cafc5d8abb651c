"""Column expressions for cleaning, rounding and comparing values."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Half a unit in the ninth decimal place, scaled by 100.
_ROUNDING_TOLERANCE = 5e-8
# At or above this magnitude, a double lacks the precision to apply the rounding tolerance.
_LARGE_VALUE_THRESHOLD = 1e5


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def round2(value: Column | str) -> Column:
    """Round to nine decimal places and then to two, with ties rounded away from zero.

    The first step absorbs floating-point noise, so summation order cannot change the last digit.
    Except for large values, both steps reduce to one epsilon adjustment in double arithmetic, which
    avoids two decimal conversions. Adding zero normalizes -0.0 to 0.0.
    """
    value = as_column(value)
    rounded = F.rint(value * 100 + F.signum(value) * _ROUNDING_TOLERANCE) / 100 + 0.0
    return F.when(F.abs(value) < _LARGE_VALUE_THRESHOLD, rounded).otherwise(
        F.round(F.round(value, 9), 2)
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first matching condition, or null if none matches."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in conditions.items()]
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all matching conditions as an array."""
    return F.array_compact(
        F.array(*[F.when(condition, label) for label, condition in conditions.items()])
    )
