"""JSON reader for the city registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skyledger.schemas import REGISTRY_SCHEMA

JSON_LINES_SUFFIXES = (".jsonl", ".ndjson")


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON files that each contain an array of `{city, latitude, longitude, timezone}` objects.

    Each array is read by a single task. For large registries, use JSON Lines in a file or directory whose
    name ends in `.jsonl` or `.ndjson`, which can be split across tasks.

    Coordinates may be JSON numbers or strings. They are kept as strings so that invalid values are reported
    by validation instead of being silently lost. A missing `entry_id` defaults to the entry's 1-based
    position across all files, ordered by path. Malformed input raises an error.
    """
    split_columns = ["file_path", "file_block_start"]
    entries = (
        spark.read.text(
            path, wholetext=not path.rstrip("/").endswith(JSON_LINES_SUFFIXES)
        )
        .select("value", *(f"_metadata.{name}" for name in split_columns))
        .select(
            *split_columns,
            F.inline(
                F.from_json("value", ArrayType(REGISTRY_SCHEMA), {"mode": "FAILFAST"})
            ),
        )
        .withColumn("order", F.monotonically_increasing_id())
    )
    split_counts = (
        entries.groupBy(*split_columns)
        .count()
        .agg(F.collect_list(F.struct(F.struct(*split_columns).alias("split"), "count")))
    )
    earlier_splits = F.filter("sizes", lambda x: x["split"] < F.struct(*split_columns))
    split_offset = F.aggregate(
        earlier_splits, F.lit(0).cast("long"), lambda acc, x: acc + x["count"]
    )
    position = F.col("before_split") + F.row_number().over(
        Window.partitionBy(*split_columns).orderBy("order")
    )
    return (
        entries.withColumn("sizes", split_counts.scalar())
        .withColumn("before_split", split_offset)
        .withColumn("entry_id", F.coalesce("entry_id", position))
        .select(*REGISTRY_SCHEMA.names)
    )
