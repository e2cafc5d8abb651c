"""Join strategies: size-checked broadcasts and skew handling for hot keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.frequent import frequent_values
from skyledger.session import get_shuffle_partitions

MAX_BROADCAST_ROWS = 100_000
MIN_SHARES, MAX_SHARES = 32, 4096
# A key with fewer rows cannot overload a task, whatever fraction of the table it accounts for.
MIN_HOT_KEY_ROWS = 1000
BITMAP_WORDS = 2**16


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table of at most `max_rows` rows; a larger one is shuffled as usual.

    Lookup keys such as codes and run ids have low cardinality, so shuffling on them causes heavy skew.
    """
    return F.broadcast(lookup) if lookup.select().offset(max_rows).isEmpty() else lookup


def prefilter_by_bitmap(
    rows: DataFrame, keys_df: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """Drop most rows whose key is not in `keys_df`, without a shuffle. An exact join must remove false positives.

    Only a fixed-size bitmap of key hashes is broadcast, regardless of the number of keys. With `how` set to
    'left_anti', return exactly the dropped rows instead, none of which has a match in `keys_df`.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), BITMAP_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(key), 64).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bitmap),
        (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0),
        how,
    )


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an input that grows with the data and whose size Spark underestimates from compressed files."""
    return rows.hint("merge")


def get_target_split_count(spark: SparkSession) -> int:
    """Return the number of equal splits needed to balance a table across the session's tasks."""
    return min(max(get_shuffle_partitions(spark), MIN_SHARES), MAX_SHARES)


def find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the `xxhash64` of each key with at least one split's worth of rows, estimated from a single sketch."""
    frequent_hashes = frequent_values(
        rows, F.xxhash64(*keys), 1 / get_target_split_count(rows.sparkSession)
    )
    return [
        row.value
        for row in frequent_hashes.collect()
        if row.estimated_rows > MIN_HOT_KEY_ROWS
    ]


def join_skewed(
    many: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    how: str | Callable[..., DataFrame] = "inner",
    hot_key_hashes: Sequence[int] | None = None,
) -> DataFrame:
    """Join `many`, which may have any number of rows per key, to `few`, which has few rows per key.

    Hot keys use a broadcast join, if their rows in `few` pass a size check, to avoid shuffling their rows in `many`.
    Other keys are joined as usual. Spark's own skew handling does not apply when
    a side is aggregated by the join key, as `few` often is. `how` is an inner or left join type,
    or a function that joins both sides. The key columns must have the same types on both. To reuse one
    `find_hot_key_hashes` result across several joins, pass it as `hot_key_hashes`.
    """
    join_fn = (
        how if callable(how) else lambda left, right: left.join(right, list(keys), how)
    )
    hot_key_hashes = (
        find_hot_key_hashes(many, keys)
        if hot_key_hashes is None
        else list(hot_key_hashes)
    )
    if not hot_key_hashes:
        return join_fn(many, few)
    is_hot = F.xxhash64(*keys).isin(hot_key_hashes)
    hot_df = join_fn(many.filter(is_hot), broadcast_if_small(few.filter(is_hot)))
    return join_fn(many.filter(~is_hot), few.filter(~is_hot)).unionByName(hot_df)


def join_salted(
    left: DataFrame, right: DataFrame, keys: Sequence[str], is_hot: Column
) -> DataFrame:
    """Inner join with salting for the keys flagged by `is_hot`, which may have many rows on both sides.

    Each hot key is spread over a square grid of salt values. Each left row is replicated across one grid row
    and each right row across one grid column, so every pair matches exactly once.
    """
    num_salts = (
        F.when(is_hot, math.isqrt(get_target_split_count(left.sparkSession)))
        .otherwise(1)
        .cast("long")
    )

    def add_salt(rows: DataFrame, hashed_col: str, exploded_col: str) -> DataFrame:
        salted_df = rows.withColumn(
            hashed_col, F.pmod(F.xxhash64(*rows.columns), num_salts)
        )
        return salted_df.withColumn(
            exploded_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )

    salt_cols = ["_line", "_column"]
    return (
        add_salt(left, *salt_cols)
        .join(add_salt(right, *reversed(salt_cols)), [*keys, *salt_cols])
        .drop(*salt_cols)
    )
