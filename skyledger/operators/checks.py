"""Generic data quality checks. Each returns its violations, so an empty result or a zero count means it passed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Counts for adjacent values are packed into one row, reducing the rows to store and shuffle by this factor.
DAYS_PER_ROW = 32
DIGITS = 10


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the duplicate keys, with their row count as `copies` and any additional aggregates."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("copies"), *aggregates)
        .filter(F.col("copies") > 1)
    )


def count_rows_by_day(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key and date bucket starting at `_start`, with daily row `_counts` and any aggregates."""
    return (
        df.withColumn(
            "_slot", F.coalesce(F.pmod(F.unix_date("date"), DAYS_PER_ROW), F.lit(0))
        )
        .groupBy(*keys, F.date_sub("date", "_slot").alias("_start"))
        .agg(_count_by_slot(DAYS_PER_ROW), *aggregates)
    )


def audit_ranges(
    before_df: DataFrame, after_df: DataFrame, ranges_df: DataFrame, key: str
) -> DataFrame:
    """Compare two snapshots of a table with a `date` column in a single pass, given at most one date range per key.

    For each key, returns the range columns, the `rows_before` and `rows_after` counts within the range, and
    `repeated`: the earliest duplicate date in `after_df` and its row count, whether or not it is in range.
    Keys without a range are included only if they have a duplicate date.
    """
    snapshots_df = before_df.select(key, "date", F.lit(False).alias("is_new")).union(
        after_df.select(key, "date", F.lit(True))
    )
    counts_df = count_rows_by_day(snapshots_df, [key, "is_new"])
    is_new = F.col("is_new")
    in_range = F.col("date").between(F.col("first_date"), F.col("last_date"))
    is_duplicate = is_new & (F.col("copies") > 1)
    return (
        counts_df.join(ranges_df, key, "full")
        .select(
            *ranges_df.columns,
            "is_new",
            "_start",
            F.posexplode_outer("_counts").alias("_slot", "copies"),
        )
        .withColumn("date", F.date_add("_start", "_slot"))
        .filter(F.col("first_date").isNotNull() | is_duplicate)
        .groupBy(*ranges_df.columns)
        .agg(
            F.sum(F.when(in_range & ~is_new, F.col("copies")).otherwise(0)).alias(
                "rows_before"
            ),
            F.sum(F.when(in_range & is_new, F.col("copies")).otherwise(0)).alias(
                "rows_after"
            ),
            F.min(F.when(is_duplicate, F.struct("date", "copies"))).alias("repeated"),
        )
    )


def count_failures(
    df: DataFrame,
    not_null: Sequence[str] = (),
    unique: str | None = None,
    rules: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Run data quality tests in a single pass over `df` and return one (`test`, `failures`) row per test.

    `not_null_<column>` counts nulls, `unique_<column>` counts non-null values that occur more than
    once, and each entry in `rules` counts the rows for which its condition is true.
    """
    conditions = {f"not_null_{name}": F.col(name).isNull() for name in not_null} | dict(
        rules or {}
    )
    failure_counts = [
        F.count_if(condition).alias(test) for test, condition in conditions.items()
    ]
    if unique:
        df = (
            df.withColumns(_split_prefix_and_slot(df, unique))
            .groupBy("_stem")
            .agg(_count_by_slot(DIGITS), *failure_counts)
        )
        failure_counts = [
            F.coalesce(F.sum(test), F.lit(0)).alias(test) for test in conditions
        ]
        duplicate_count = F.array_size(F.filter("_counts", lambda count: count > 1))
        failure_counts.append(
            F.coalesce(F.sum(duplicate_count), F.lit(0)).alias(f"unique_{unique}")
        )
    return df.agg(*failure_counts).unpivot([], None, "test", "failures")


def _count_by_slot(num_slots: int) -> Column:
    return F.expr(
        f"array({', '.join(f'count_if(_slot = {slot})' for slot in range(num_slots))})"
    ).alias("_counts")


def _split_prefix_and_slot(df: DataFrame, name: str) -> dict[str, Column]:
    """Split a column into a grouping prefix (`_stem`) and an index into the counts array (`_slot`).

    Strings that differ only in a trailing digit share a prefix and use that digit as their slot. Nulls have no slot.
    """
    prefix = F.col(name)
    slot = F.when(F.col(name).isNotNull(), 0)
    if df.schema[name].dataType != StringType():
        return {"_stem": prefix, "_slot": slot}
    digit = F.ascii(F.substring(name, -1, 1)) - ord("0")
    is_digit = digit.between(0, DIGITS - 1)
    padded_prefix = F.concat(F.substring(name, 1, F.length(name) - 1), F.lit("0"))
    return {
        "_stem": F.when(is_digit, padded_prefix).otherwise(prefix),
        "_slot": F.when(is_digit, digit).otherwise(slot),
    }
