"""Operators for daily time series: tables with at most one row per key and date.

With one row per date, the size of a series is bounded by its date range, however often its key was loaded,
so it is safe to partition by key. All windows here use the same partitioning and ordering, so any number
of them, and a later aggregation by key, share one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.values import any_of


@dataclass(frozen=True)
class DailySeries:
    """The key columns and date column that define a daily time series."""

    keys: tuple[str, ...]
    date: str = "date"

    def ordered(self) -> WindowSpec:
        """Return a window partitioned by key and ordered by date, for `lag` and `lead`."""
        return Window.partitionBy(*self.keys).orderBy(self.date)

    def whole(self) -> WindowSpec:
        """Return a window over all rows of the series."""
        return self.ordered().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def so_far(self) -> WindowSpec:
        """Return a cumulative window over the current row and all preceding rows."""
        return self.ordered().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def earlier(self) -> WindowSpec:
        """Return a window over all preceding rows, excluding the current row."""
        return self.ordered().rowsBetween(Window.unboundedPreceding, -1)

    def rolling(self, agg_expr: str, days: int, lag: int = 0) -> Column:
        """Apply a SQL aggregate, such as `avg(x)`, over the `days` calendar days ending `lag` days before the row.

        Missing dates are allowed. The frame is written in SQL because `rangeBetween` does not support dates.
        """
        if days < 1 or lag < 0:
            raise ValueError(
                f"A trailing window needs days >= 1 and lag >= 0, not {days} and {lag}."
            )
        return self._over_days(
            agg_expr, f"{days + lag - 1} PRECEDING", f"{lag} PRECEDING"
        )

    def rolling_count(self, count_expr: str, days: int, lag: int = 0) -> Column:
        """Compute a rolling `count` or `count_if` as the difference of two running counts.

        Spark recomputes a sliding frame for every row, but evaluates a growing frame incrementally. Sums do not
        use this optimization, as one huge value would cause precision loss in all later differences.
        """
        count_through_end = self._over_days(
            count_expr, "UNBOUNDED PRECEDING", f"{lag} PRECEDING"
        )
        count_before_start = self._over_days(
            count_expr, "UNBOUNDED PRECEDING", f"{lag + days} PRECEDING"
        )
        return count_through_end - count_before_start

    def rolling_on(
        self, as_of_col: str, agg_func: str, value_col: str, days: int, lag: int = 0
    ) -> Column:
        """Compute a rolling `agg_func(value_col)` on the single date per series in `as_of_col`; other rows get null.

        Using one frame for the entire series costs O(1) per row, regardless of window length.
        """
        days_before = F.datediff(as_of_col, self.date)
        value_in_window = F.when(
            days_before.between(lag, lag + days - 1), F.col(value_col)
        )
        return F.when(
            days_before == 0,
            F.call_function(agg_func, value_in_window).over(self.whole()),
        )

    def day_number(self) -> Column:
        """Return the row's 1-based calendar day number within its series."""
        return F.datediff(self.date, F.min(self.date).over(self.so_far())) + 1

    def spans(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Return the `first_date` and `last_date` of each series, with any additional aggregates."""
        return df.groupBy(*self.keys).agg(
            F.min(self.date).alias("first_date"),
            F.max(self.date).alias("last_date"),
            *aggregates,
        )

    def fill_gaps(
        self,
        df: DataFrame,
        flag_col: str,
        carry: Sequence[str] = (),
        bounds: tuple[str, str] | None = None,
    ) -> DataFrame:
        """Add a row, flagged in `flag_col`, for every missing date in a series.

        A series runs from its first to its last date, or between the two columns named in `bounds`,
        which must enclose those dates. Added rows copy the `carry` columns from an adjacent row; other value columns
        are null. Each row is exploded into the dates up to the next row, so there is no join and no gap length limit.
        """
        start_col, end_col = bounds or (self.date, self.date)
        preserved_cols = {*self.keys, self.date, *carry}
        is_first = F.lag(self.date).over(self.ordered()).isNull()
        fill_end = F.coalesce(
            F.date_sub(F.lead(self.date).over(self.ordered()), 1), end_col
        )
        offset_bounds = {
            "_from": F.when(is_first, F.datediff(start_col, self.date)).otherwise(0),
            "_to": F.datediff(fill_end, self.date),
        }
        is_original = F.col("_offset") == 0
        return (
            df.withColumns(offset_bounds)
            .withColumn("_offset", F.explode(F.sequence("_from", "_to")))
            .withColumns(
                {
                    **{
                        col_name: F.when(is_original, F.col(col_name))
                        for col_name in df.columns
                        if col_name not in preserved_cols
                    },
                    self.date: F.date_add(self.date, "_offset"),
                    flag_col: ~is_original,
                }
            )
            .drop("_from", "_to", "_offset")
        )

    def gaps(self, df: DataFrame) -> DataFrame:
        """Return one row per range of missing dates within a series, from `gap_start` to `gap_end` inclusive."""
        return df.select(
            *self.keys,
            F.date_add(self.date, 1).alias("gap_start"),
            F.date_sub(F.lead(self.date).over(self.ordered()), 1).alias("gap_end"),
        ).filter(F.col("gap_start") <= F.col("gap_end"))

    def streak(self, condition: Column, running_count: Column) -> Column:
        """Count the days on which `condition` has been true since it was last false, given its running count.

        A null condition returns null and neither extends nor resets the streak. Subtracting the
        count at the last reset, rather than partitioning by streak, avoids a second sort.
        """
        count_at_last_reset = F.max(F.when(~condition, running_count)).over(
            self.so_far()
        )
        return F.when(
            condition.isNotNull(),
            running_count - F.coalesce(count_at_last_reset, F.lit(0)),
        )

    def runs(
        self,
        df: DataFrame,
        value_cols: Sequence[str],
        *aggregates: Column,
        bridge_gaps: bool,
    ) -> DataFrame:
        """Collapse each run of consecutive rows with equal `value_cols` into its `start_date`, `end_date` and `length`.

        A missing date ends a run unless `bridge_gaps` is set.
        """
        break_conditions = [
            ~F.col(col_name).eqNullSafe(F.lag(col_name).over(self.ordered()))
            for col_name in value_cols
        ]
        if not bridge_gaps:
            break_conditions.append(
                F.datediff(self.date, F.lag(self.date).over(self.ordered())) > 1
            )
        return (
            df.withColumn("_starts", any_of(break_conditions))
            .withColumn("_run", F.count_if("_starts").over(self.so_far()))
            .groupBy(*self.keys, "_run", *value_cols)
            .agg(
                F.min(self.date).alias("start_date"),
                F.max(self.date).alias("end_date"),
                F.count("*").alias("length"),
                *aggregates,
            )
            .drop("_run")
        )

    def _over_days(self, agg_expr: str, start: str, end: str) -> Column:
        keys = ", ".join(f"`{key}`" for key in self.keys)
        return F.expr(
            f"{agg_expr} OVER (PARTITION BY {keys} ORDER BY `{self.date}` RANGE BETWEEN {start} AND {end})"
        )
