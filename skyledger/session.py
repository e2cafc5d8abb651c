"""Spark session defaults and helpers for materializing intermediate results to shared storage."""

from __future__ import annotations

import os
import sys
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.files import Files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOCAL_WORK_DIR_ENV_VAR = "SKYLEDGER_LOCAL_WORK_DIR"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep streaming state on disk rather than on the executors' heaps.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Runs and micro-batches reuse the same plans, which generate more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Above 32 directories, Spark launches a listing job with one task each. In local mode that only adds overhead.
LOCAL_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "1024"}

COMPACT_CODEC = "zstd"
# With any lower limit, Spark checks the Arrow batch size after every row. The row count limit suffices for narrow rows.
SHORT_ROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}

_materialized_paths: ContextVar[list[str]] = ContextVar("materialized")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by `settings`."""
    builder = SparkSession.builder.appName("skyledger").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local(spark):
        for name, value in LOCAL_SETTINGS.items():
            spark.conf.set(name, spark.conf.get(name, value))
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(rows: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all shuffle partitions before a fan-out step.

    Spark sizes tasks by their input and would otherwise run that step in only one or two tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *rows.columns)


def new_work_path(spark: SparkSession, label: str) -> str:
    """Name a new folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave that setting out. It then uses the folder in the environment variable
    `SKYLEDGER_LOCAL_WORK_DIR`, or else its `spark.sql.warehouse.dir`.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not root and _is_local(spark):
        root = os.environ.get(LOCAL_WORK_DIR_ENV_VAR) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    if not root:
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return f"{root.rstrip('/')}/skyledger/{context.applicationId}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str, compact: bool = False) -> DataFrame:
    """Write `rows` to shared storage and read them back, so they are computed once and survive executor loss.

    `compact` is intended for very large numbers of narrow rows and trades some write time for smaller files.
    """
    spark = rows.sparkSession
    path = new_work_path(spark, label)
    with using_settings(spark, SHORT_ROW_SETTINGS if compact else {}):
        (
            rows.write.option("compression", COMPACT_CODEC) if compact else rows.write
        ).parquet(path)
    _materialized_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(
    rows: DataFrame, label: str, key: str, buckets: int
) -> DataFrame:
    """Materialize `rows` in compact mode, bucketed so that windows partitioned by `key` avoid a shuffle.

    Each input partition should hold one bucket. Spark reads bucketing metadata only from the catalog,
    so the output is registered as an external table and dropped once the DataFrame is resolved.
    """
    spark = rows.sparkSession
    path = new_work_path(spark, label)
    table_name = f"skyledger_{uuid.uuid4().hex}"
    with using_settings(spark, SHORT_ROW_SETTINGS):
        rows.write.bucketBy(buckets, key).saveAsTable(
            table_name, "parquet", path=path, compression=COMPACT_CODEC
        )
    _materialized_paths.get([]).append(path)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories materialized in this context. Their DataFrames must not be used afterwards."""
    token = _materialized_paths.set([])
    try:
        yield
    finally:
        paths = _materialized_paths.get()
        _materialized_paths.reset(token)
        for path in paths:
            Files(spark, path).remove(path)


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session's SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so workers can run its functions without installing it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
