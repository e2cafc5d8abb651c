"""Skew-aware window operators and as-of joins over timestamped rows.

A regular window sorts all rows of a hot key in one task. When a hot key exists, time is split into
slices with roughly equal row counts. The operators run within each slice, and only one or two rows
per slice are processed across the whole key. Without a hot key they use regular windows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.operators.joins import (
    get_target_split_count,
    find_hot_key_hashes,
    join_skewed,
)
from skyledger.session import materialize


@dataclass(frozen=True)
class Timeline:
    """Key columns, time column and slice boundaries (`cuts`, in epoch microseconds) of a time series."""

    keys: tuple[str, ...]
    time: str
    cuts: tuple[int, ...] = ()

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str], time_col: str) -> Timeline:
        """Build a timeline that is sliced at time quantiles if `df` has a hot key, and unsliced otherwise."""
        if not find_hot_key_hashes(df, keys):
            return cls(tuple(keys), time_col)
        num_slices = get_target_split_count(df.sparkSession)
        times = df.select(F.unix_micros(time_col).alias("micros"))
        quantiles = times.approxQuantile(
            "micros", [n / num_slices for n in range(1, num_slices)], 0.25 / num_slices
        )
        return cls(tuple(keys), time_col, tuple(sorted(set(map(int, quantiles)))))

    def with_previous(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add `value` from the key's previous row (null for the first). Timestamps must be unique per key."""
        return self._with_adjacent(df, value, output_col, offset=1)

    def with_next(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add `value` from the key's next row (null for the last). Timestamps must be unique per key."""
        return self._with_adjacent(df, value, output_col, offset=-1)

    def join_greatest(
        self, probes: DataFrame, facts: DataFrame, value_col: str
    ) -> DataFrame:
        """Add to each probe row the maximum `value_col` among its key's facts at or before its timestamp.

        This is a standard as-of join when the value is a struct whose first field is the fact's timestamp.
        Facts and probes are unioned and sorted together, which avoids join fan-out.
        """
        facts = facts.select(*self.keys, self.time, value_col)
        events = probes.withColumn("_is_probe", F.lit(True)).unionByName(
            facts, allowMissingColumns=True
        )
        group_cols = self.keys
        if self.cuts:
            events = self._with_slice(events)
            group_cols = (*self.keys, "_slice")
            prior_slices = (
                Window.partitionBy(*self.keys)
                .orderBy("_slice")
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            prior_max = events.groupBy(*group_cols).agg(
                F.max(F.max(value_col)).over(prior_slices).alias(value_col)
            )
            # Seed each slice with the maximum of earlier slices, as a fact whose null timestamp sorts first.
            events = events.unionByName(prior_max, allowMissingColumns=True)
        window = (
            Window.partitionBy(*group_cols)
            .orderBy(self.time, "_is_probe")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            events.withColumn(value_col, F.max(value_col).over(window))
            .filter("_is_probe")
            .select(*probes.columns, value_col)
        )

    def join_latest_earlier_day(
        self, probes: DataFrame, facts: DataFrame, value_col: str
    ) -> DataFrame:
        """Like `join_greatest`, but match only facts dated before the probe's `date`.

        `value_col` is a struct whose first field is the fact's `date`. Usually no facts exist yet for
        the probe's date or later, so the plain as-of join is sufficient.
        """
        joined = materialize(self.join_greatest(probes, facts, value_col), "as-of")
        is_too_recent = F.coalesce(
            F.col(f"{value_col}.date") >= F.col("date"), F.lit(False)
        )
        unresolved = joined.filter(is_too_recent).drop(value_col)
        if unresolved.isEmpty():
            return joined
        join_keys = [*self.keys, "date", self.time]
        candidates = join_skewed(
            facts, unresolved.select(*self.keys).distinct(), self.keys, "left_semi"
        )
        matches = self._search_earlier_days(
            unresolved.select(*join_keys).distinct(), candidates, value_col
        )
        return joined.filter(~is_too_recent).unionByName(
            unresolved.join(matches, join_keys, "left")
        )

    def _search_earlier_days(
        self, probes: DataFrame, facts: DataFrame, value_col: str
    ) -> DataFrame:
        """Match earlier-dated facts using one as-of join per bit of the day number, keyed by the higher bits.

        One day number is less than another if and only if it has a 0 at the highest bit where they differ.
        """
        first_day = facts.agg(F.min(F.unix_date(f"{value_col}.date"))).first()[0]
        last_day = probes.agg(F.max(F.unix_date("date"))).first()[0]
        bits = F.lit(list(range(max(last_day - first_day, 1).bit_length())))

        def explode_bits(df: DataFrame, date_col: str, bit_value: int) -> DataFrame:
            return (
                df.filter(F.unix_date(date_col).between(first_day, last_day))
                .select(
                    "*",
                    (F.unix_date(date_col) - first_day).alias("_day"),
                    F.explode(bits).alias("_bit"),
                )
                .filter(F.bit_get("_day", "_bit") == bit_value)
                .withColumn("_above", F.expr("shiftright(_day, _bit + 1)"))
            )

        by_bit = replace(self, keys=(*self.keys, "_bit", "_above"))
        matches = by_bit.join_greatest(
            explode_bits(probes, "date", 1),
            explode_bits(facts, f"{value_col}.date", 0),
            value_col,
        )
        return matches.groupBy(*probes.columns).agg(F.max(value_col).alias(value_col))

    def _with_adjacent(
        self, df: DataFrame, value: Column, output_col: str, offset: int
    ) -> DataFrame:
        def build_window(*group_cols: Column | str) -> WindowSpec:
            return Window.partitionBy(*self.keys, *group_cols).orderBy(self.time)

        adjacent = F.lag(value, offset)
        if not self.cuts:
            return df.withColumn(output_col, adjacent.over(build_window()))

        # The first and last rows of a key's slices share one window partition; other rows are partitioned by slice.
        slice_window = build_window("_slice")
        boundary_window = build_window(F.when(~F.col("_at_edge"), F.col("_slice")))
        crosses_boundary = F.lag(self.time, offset).over(slice_window).isNull()
        is_boundary_row = (
            crosses_boundary | F.lag(self.time, -offset).over(slice_window).isNull()
        )
        return (
            self._with_slice(df)
            .withColumns(
                {
                    output_col: adjacent.over(slice_window),
                    "_looks_outside": crosses_boundary,
                    "_at_edge": is_boundary_row,
                }
            )
            .withColumn(
                output_col,
                F.when(
                    F.col("_looks_outside"), adjacent.over(boundary_window)
                ).otherwise(F.col(output_col)),
            )
            .select(*df.columns, output_col)
        )

    def _with_slice(self, df: DataFrame) -> DataFrame:
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf],
            inputCol="_micros",
            outputCol="_slice",
        )
        return bucketizer.transform(
            df.withColumn("_micros", F.unix_micros(self.time))
        ).drop("_micros")
