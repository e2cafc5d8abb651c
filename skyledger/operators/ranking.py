"""Top-N per group, prefix sums and ranks, without shuffling an entire group to a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.joins import join_skewed

# Up to this threshold, Spark applies the window group limit map-side, before the shuffle.
MAP_SIDE_LIMIT = 1000


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    position_col: str = "position",
    largest_group: int | None = None,
) -> DataFrame:
    """Keep the first `limit` rows of each group, numbered from 1 in `position_col`.

    If the limit is too large for Spark to apply map-side, it is first applied per salt bucket. The salt count
    makes one bucket of the `largest_group` (default: all rows) as large as the combined output of its buckets.
    """
    num_salts = (
        math.isqrt((largest_group or df.count()) // limit)
        if limit > MAP_SIDE_LIMIT
        else 1
    )
    if num_salts > 1:
        salt = F.pmod(F.xxhash64(*df.columns), num_salts)
        df = _limit_by_row_number(
            df, [*keys, salt], order_by, limit, position_col
        ).drop(position_col)
    return _limit_by_row_number(df, keys, order_by, limit, position_col)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], precedence_cols: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, ordered by `precedence_cols` descending with nulls last."""
    order_by = [F.desc_nulls_last(col_name) for col_name in precedence_cols]
    return top_n_per_group(df, keys, order_by, 1, "_position").drop("_position")


def with_exclusive_prefix_sum(
    df: DataFrame, order_col: str, value_col: str, block_id: Column, output_col: str
) -> DataFrame:
    """Add the sum of `value_col` over all rows with a smaller `order_col`, whose values must be distinct.

    `block_id` splits the ordering into ascending ranges. Each block is summed in its own window partition and
    offset by the totals of the preceding blocks, so only one total per block is shared between tasks.
    """
    blocked_df = df.withColumn("_block", block_id)
    block_totals = blocked_df.groupBy("_block").agg(F.sum(value_col).alias("total"))
    blocked_df = blocked_df.withColumn(
        "_totals",
        block_totals.agg(F.collect_list(F.struct("_block", "total"))).scalar(),
    )
    block_offset = F.aggregate(
        F.filter("_totals", lambda entry: entry["_block"] < F.col("_block")),
        F.lit(0).cast("long"),
        lambda acc, entry: acc + entry["total"],
    )
    preceding_window = (
        Window.partitionBy("_block")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        blocked_df.withColumn(output_col, block_offset)
        .drop("_totals")
        .withColumn(
            output_col,
            F.col(output_col)
            + F.coalesce(F.sum(value_col).over(preceding_window), F.lit(0)),
        )
        .drop("_block")
    )


def with_rank(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add a global rank: 1 plus the number of rows with a smaller numeric `value_col`. Ties share a rank.

    Rows are counted per distinct value first. Blocks widen with the magnitude of the values, which
    bounds the block count over the full range of doubles. `df` is scanned more than once.
    """
    counts = df.groupBy(value_col).agg(F.count("*").alias("_rows"))
    block_id = F.floor(F.asinh(value_col) * 16)
    ranks = with_exclusive_prefix_sum(
        counts, value_col, "_rows", block_id, output_col
    ).select(value_col, (F.col(output_col) + 1).alias(output_col))
    return join_skewed(df, ranks, [value_col], "left").select(*df.columns, output_col)


def _limit_by_row_number(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
    position_col: str,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(position_col, F.row_number().over(window)).filter(
        F.col(position_col) <= limit
    )
