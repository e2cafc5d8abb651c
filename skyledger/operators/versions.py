"""SCD Type 2 histories. A version is valid over [`valid_from`, `valid_to`) and is open if `valid_to` is null."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.values import first_matching_label
from skyledger.operators.blocks import repartition_by_key
from skyledger.operators.joins import broadcast_if_small, find_hot_key_hashes
from skyledger.operators.ranking import deduplicate_by_key
from skyledger.operators.timeline import Timeline
from skyledger.session import materialize


def merge_snapshot(
    history: DataFrame,
    current: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    as_of: datetime,
) -> DataFrame:
    """Merge the `current` snapshot, which must have one row per key, into the history.

    An open version is closed if it differs from its key's current row in a tracked column. A current
    row that matches no open version opens a new one. Comparisons are null-safe, and keys missing from
    `current` stay open. Closed versions pass through without a shuffle; the remaining rows are shuffled
    once. Those rows are counted first, so `current` should be cheap to read.
    """
    is_open = F.col("valid_to").isNull()
    open_versions = history.filter(is_open)
    validity_cols = {
        "valid_from": F.lit(as_of),
        "valid_to": F.lit(None).cast("timestamp"),
    }
    candidates = (
        current.filter(F.col(key).isNotNull())
        .withColumns(validity_cols)
        .select(*history.columns)
    )
    merged = history.filter(~is_open)
    if hot_hashes := find_hot_key_hashes(open_versions, [key]):
        is_hot = F.xxhash64(key).isin(hot_hashes)
        merged = merged.unionByName(
            _merge_hot_keys(
                open_versions.filter(is_hot),
                candidates.filter(is_hot),
                key,
                tracked_cols,
                as_of,
            )
        )
        open_versions = open_versions.filter(~is_hot)
        candidates = candidates.filter(~is_hot)
    return merged.unionByName(
        _merge_by_key(open_versions, candidates, key, tracked_cols, as_of)
    )


def diff_snapshots(
    old: DataFrame, new: DataFrame, keys: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Return the keys that differ between two snapshots, with `compare_cols` as structs `old` and `new`.

    Each snapshot must have one row per key. A struct is null if the key is missing from that snapshot.
    """
    before = old.select(*keys, F.struct(*compare_cols).alias("old"))
    after = new.select(*keys, F.struct(*compare_cols).alias("new"))
    return before.join(after, list(keys), "full").filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )


def build_version_history(
    readings: DataFrame, keys: Sequence[str], time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build a history from one reading per key and timestamp. Each change in `tracked_cols` starts a version."""
    state = F.struct(*tracked_cols)
    timeline = Timeline.measure(readings, keys, time_col)
    changes = timeline.with_previous(readings, state, "_before").filter(
        ~state.eqNullSafe(F.col("_before"))
    )
    return timeline.with_next(
        changes.drop("_before"), F.col(time_col), "valid_to"
    ).withColumnRenamed(time_col, "valid_from")


def get_versions_as_of(history: DataFrame, key: str, as_of: datetime) -> DataFrame:
    """Return the version of each key valid at `as_of`, choosing the latest if several overlap."""
    timestamp = F.lit(as_of)
    valid_to = F.col("valid_to")
    active_versions = history.filter(
        (F.col("valid_from") <= timestamp)
        & (valid_to.isNull() | (valid_to > timestamp))
    )
    return deduplicate_by_key(active_versions, [key], ["valid_from"])


def find_invalid_intervals(history: DataFrame, key: str) -> DataFrame:
    """Return invalid versions. A key's intervals must be non-empty and contiguous, and end in its only open version."""
    start = F.col("valid_from")
    end = F.col("valid_to")
    next_start = F.col("next_valid_from")
    problem = first_matching_label(
        {
            "empty_interval": end <= start,
            "left_open": end.isNull() & next_start.isNotNull(),
            "overlap": end > next_start,
            "gap": end < next_start,
            "last_closed": end.isNotNull() & next_start.isNull(),
        }
    )
    timeline = Timeline.measure(history, [key], "valid_from")
    intervals = timeline.with_next(
        history.select(key, start, end), start, "next_valid_from"
    )
    return intervals.withColumn("problem", problem).dropna(subset="problem")


def _merge_by_key(
    open_versions: DataFrame,
    candidates: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    as_of: datetime,
) -> DataFrame:
    """Merge using a window sorted by the tracked columns, so each candidate follows any identical open version."""
    state = F.struct(*tracked_cols)
    is_new = F.col("_is_new")
    state_window = Window.partitionBy("_stem", key).orderBy(*tracked_cols, is_new)
    key_window = state_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merge_cols = {
        "valid_to": F.when(
            F.max(F.when(is_new, state)).over(key_window) != state, F.lit(as_of)
        ),
        "_is_held": is_new & state.eqNullSafe(F.lag(state).over(state_window)),
    }
    combined = open_versions.withColumn("_is_new", F.lit(False)).unionByName(
        candidates.withColumn("_is_new", F.lit(True))
    )
    # Co-locate keys that differ only in their last two characters, such as dates in the same month.
    key_str = F.col(key).cast("string")
    combined = repartition_by_key(
        combined.withColumn(
            "_stem", F.xxhash64(F.substring(key_str, 1, F.length(key_str) - 2))
        ),
        "_stem",
    )
    return (
        combined.withColumns(merge_cols)
        .filter("NOT _is_held")
        .select(*open_versions.columns)
    )


def _merge_hot_keys(
    open_versions: DataFrame,
    candidates: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    as_of: datetime,
) -> DataFrame:
    """Merge hot keys, broadcasting the candidates when small to avoid shuffling the many open versions."""
    state = F.struct(*tracked_cols)
    candidates = materialize(candidates, "hot-candidates")
    joined = open_versions.join(
        broadcast_if_small(candidates.select(key, state.alias("_new"))), key, "left"
    )
    updated = joined.withColumn(
        "valid_to", F.when(F.col("_new") != state, F.lit(as_of))
    ).drop("_new")
    unchanged_keys = joined.filter(F.col("_new") == state).select(key).distinct()
    return updated.unionByName(candidates.join(unchanged_keys, key, "left_anti"))
