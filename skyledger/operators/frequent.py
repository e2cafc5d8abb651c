"""Approximate frequent values (heavy hitters) of a column, without shuffling the input rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# This many counters per potentially qualifying value keeps the count error below a third of the threshold.
COUNTERS_PER_VALUE = 16
MERGE_GROUPS = 256


def frequent_values(rows: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return each non-null `value` whose `estimated_rows` is at least `min_share` of `total_rows`.

    Each map task builds a sketch. Sketches are merged in groups so that no single task receives them all,
    then the groups' top-k counts are summed by value.
    """
    num_counters = math.ceil(1 / min_share) * COUNTERS_PER_VALUE
    top_k = F.expr(f"approx_top_k(value, {num_counters // 2}, {num_counters})")
    sketches = (
        rows.select(
            value.alias("value"),
            F.pmod(F.spark_partition_id(), MERGE_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(F.count("*").alias("rows"), top_k.alias("leaders"))
    )
    # Encode the total as the count of the null value. It is the largest count, and few other values can qualify.
    total_entry = F.struct(F.lit(None).alias("item"), F.col("rows").alias("count"))
    entries = F.concat(
        F.filter("leaders", lambda entry: entry["item"].isNotNull()),
        F.array(total_entry),
    )
    return (
        sketches.select(F.inline(entries).alias("value", "rows"))
        .groupBy("value")
        .agg(F.sum("rows").alias("estimated_rows"))
        .orderBy(F.desc("estimated_rows"))
        .limit(2 * math.ceil(1 / min_share) + 1)
        .agg(
            F.max(F.when(F.isnull("value"), F.col("estimated_rows"))).alias(
                "total_rows"
            ),
            F.collect_list(F.struct("value", "estimated_rows")).alias("leaders"),
        )
        .select(F.inline("leaders"), "total_rows")
        .filter(
            F.col("value").isNotNull()
            & (F.col("estimated_rows") >= F.col("total_rows") * min_share)
        )
    )
