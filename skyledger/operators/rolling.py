"""Rolling statistics over trailing windows of any length.

Spark recomputes a sliding frame for every row, so an n-day window costs O(n) per row. Here the sliding
frame covers only about sqrt(n) days, and each window is merged from such blocks, fetched with `lag`.
Unlike subtracting running sums, this uses no values from outside the window.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.series import DailySeries

# For shorter blocks, the merge overhead outweighs the savings.
MIN_BLOCK_DAYS = 10
_BLOCK_AGGREGATES = ("count", "sum", "min", "max", "var_pop")

BlockAggregates = dict[str, Column]


def compute_rolling_stats(
    df: DataFrame, series: DailySeries, settings: Sequence[tuple[str, int]]
) -> DataFrame:
    """Compute count, sum, mean, min, max and sample standard deviation per row and (measure, window days) setting.

    `df` must have no date gaps, as after `DailySeries.fill_gaps`. All settings share one sort.
    """
    stats_cols = [f"_setting_{index}" for index in range(len(settings))]
    for col_name, (measure, days) in zip(stats_cols, settings):
        blocks_df, blocks = _with_block_aggregates(df, series, measure, days)
        totals = {
            f"_{aggregate}": _add(block[aggregate] for block in blocks)
            for aggregate in ("count", "sum")
        }
        statistics = F.struct(
            F.lit(measure).alias("measure"),
            F.lit(days).alias("window_days"),
            F.least("_day_number", F.lit(days)).cast("long").alias("calendar_days"),
            *_merge_block_stats(blocks, F.col("_count"), F.col("_sum")),
        )
        df = blocks_df.withColumns(totals).select(
            *df.columns, statistics.alias(col_name)
        )
    return df.select(*series.keys, series.date, F.inline_outer(F.array(*stats_cols)))


def _with_block_aggregates(
    df: DataFrame, series: DailySeries, measure: str, days: int
) -> tuple[DataFrame, list[BlockAggregates]]:
    """Add partial aggregates for the blocks that make up each row's window; the earliest block may be shorter."""
    if days < 1:
        raise ValueError(f"A trailing window needs days >= 1, not {days}.")
    block_days = min(max(math.isqrt(days), MIN_BLOCK_DAYS), days)
    sliding_cols = {"_day_number": series.day_number()}
    lagged_cols = {}
    blocks = []
    for lag in range(0, days, block_days):
        frame_days = min(block_days, days - lag)
        for aggregate in _BLOCK_AGGREGATES:
            if lag and frame_days == block_days:
                lagged_cols[f"_{aggregate}_{lag}"] = F.lag(f"_{aggregate}_0", lag).over(
                    series.ordered()
                )
            else:
                sliding_cols[f"_{aggregate}_{lag}"] = series.rolling(
                    f"{aggregate}(`{measure}`)", frame_days, lag
                )
        blocks.append(
            {aggregate: F.col(f"_{aggregate}_{lag}") for aggregate in _BLOCK_AGGREGATES}
        )
    return df.withColumns(sliding_cols).withColumns(lagged_cols), blocks


def _merge_block_stats(
    blocks: Sequence[BlockAggregates], count: Column, total: Column
) -> list[Column]:
    """Merge block aggregates into window statistics. Variance combines the within- and between-block sums of squares."""
    mean = F.try_divide(total, count)
    # `least` and `greatest` need two arguments and ignore nulls, so pad with a null to support a single block.
    minimum = F.least(F.lit(None), *[block["min"] for block in blocks])
    maximum = F.greatest(F.lit(None), *[block["max"] for block in blocks])
    sum_of_squares = _add(
        block["count"]
        * (block["var_pop"] + (F.try_divide(block["sum"], block["count"]) - mean) ** 2)
        for block in blocks
    )
    stddev = F.sqrt(
        F.try_divide(
            F.when(minimum < maximum, sum_of_squares).otherwise(0.0), count - 1
        )
    )
    statistics = {
        "total": total,
        "mean": mean,
        "minimum": minimum,
        "maximum": maximum,
        "deviation": stddev,
    }
    return [
        count.alias("value_count"),
        *[F.when(count > 0, value).alias(name) for name, value in statistics.items()],
    ]


def _add(terms: Iterable[Column]) -> Column:
    return sum(F.coalesce(term, F.lit(0)) for term in terms)
