"""Range joins between dated rows and inclusive date ranges (`first_date`, `last_date`) with the same key.

Ranges are binned by calendar month and joined on key and month. Each row is therefore compared only with
the ranges that overlap its month, and a hot key is spread across its months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import month_index, month_start
from skyledger.session import repartition_for_fanout


def join_ranges(
    rows: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Join each row to the ranges with the same key that contain its `date` and satisfy the optional condition `also`.

    Apart from the keys, the two sides must not share column names.
    """
    aliases = {key: f"_range_{key}" for key in keys}
    monthly_ranges = ranges.withColumnsRenamed(aliases).withColumn(
        "_month", F.explode(_month_sequence())
    )
    conditions = [
        *[F.col(key) == F.col(alias) for key, alias in aliases.items()],
        month_index("date") == F.col("_month"),
        F.col("date").between(F.col("first_date"), F.col("last_date")),
    ]
    if also is not None:
        conditions.append(also)
    return rows.join(monthly_ranges, conditions, how).drop("_month", *aliases.values())


def replace_ranges(
    target: DataFrame, ranges: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace the target's rows within `ranges` with `rows`. Covered dates missing from `rows` are deleted."""
    return join_ranges(
        target, ranges.select(*keys, "first_date", "last_date"), keys, "left_anti"
    ).unionByName(rows)


def explode_range_months(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per month it overlaps, with the first day of that month as `date`."""
    return ranges.withColumn("date", F.explode(_month_sequence())).withColumn(
        "date", month_start("date")
    )


def explode_range_days(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per `date`. A range that ends before it starts produces no rows."""
    last_offset = F.datediff("last_date", "first_date")
    offsets = F.when(last_offset >= 0, F.sequence(F.lit(0), last_offset))
    return (
        repartition_for_fanout(ranges)
        .withColumn("date", F.explode(offsets))
        .withColumn("date", F.date_add("first_date", "date"))
    )


def _month_sequence() -> Column:
    return F.sequence(month_index("first_date"), month_index("last_date"))
