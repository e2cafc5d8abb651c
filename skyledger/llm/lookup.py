"""Join arbitrarily skewed data to a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import get_target_split_count


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_columns: Sequence[str], how: str
) -> DataFrame:
    """Inner- or left-join `df` to `lookup`, salting the join key with a hash of `salt_columns`.

    Each lookup row is replicated only for the salts that occur with its key, so rare keys add little overhead.
    `df` is scanned twice.
    """
    salted = df.withColumn(
        "_salt",
        F.pmod(F.xxhash64(*salt_columns), get_target_split_count(df.sparkSession)),
    )
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], how).drop("_salt")
