"""Readers for the input tables in a data directory, each stored as `<name>.parquet` (a file or a directory)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger import schemas

INPUT_SCHEMAS = {
    "api_responses": schemas.RESPONSES_SCHEMA,
    "chart_requests": schemas.CHART_REQUESTS_SCHEMA,
    "city_registry": schemas.REGISTRY_SCHEMA,
    "load_runs": schemas.RUNS_SCHEMA,
    "weather_batches": schemas.BATCHES_SCHEMA,
    "weather_codes": schemas.CODES_SCHEMA,
    "weather_daily": schemas.RAW_SCHEMA,
    "weather_history": schemas.HISTORY_SCHEMA,
}
# A file backlog larger than this is split across multiple micro-batches.
BYTES_PER_BATCH = 64 * 1024**3


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the files of an input table as a stream."""
    # The braces make the path a glob, the only form in which the streaming file source accepts a single file.
    return stream_files(spark, f"{data_dir}/{{{name}.parquet}}", INPUT_SCHEMAS[name])


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files that arrive under `path` as a stream."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    return spark.readStream.schema(schema).options(**rate_limit).parquet(path)
