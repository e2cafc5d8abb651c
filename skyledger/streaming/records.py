"""Streaming jobs over fetched records: version history, and forecasts joined to later observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.dates import SECONDS_PER_DAY, weather_key
from skyledger.functions.values import finite_or_null
from skyledger.operators.joins import find_hot_key_hashes, join_skewed, join_salted
from skyledger.operators.versions import build_version_history
from skyledger.plans.staging import filled_mean_temperature, nullify_non_finite_measures
from skyledger.schemas import (
    DATE,
    DAY_KEY,
    DOUBLE,
    BOOLEAN,
    TIMESTAMP,
    TEXT,
    TRACKED_COLUMNS,
    TRACKED_TYPES,
    schema,
)
from skyledger.session import materialize
from skyledger.sources.changes import ChangeLog, append_idempotent
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import BY_MONTH, BY_MONTH_AND_CITY, Warehouse
from skyledger.streaming.batches import cities_of, start

# The service forecasts up to 16 days ahead, and observations arrive the following day.
MAX_WAIT_DAYS = 17

VERSIONS_SCHEMA = schema(
    weather_key=TEXT,
    city=TEXT,
    date=DATE,
    **TRACKED_TYPES,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
)
FORECAST_ERRORS_SCHEMA = schema(
    city=TEXT,
    date=DATE,
    forecast_at=TIMESTAMP,
    observed_at=TIMESTAMP,
    forecast_temp_c=DOUBLE,
    observed_temp_c=DOUBLE,
    temp_error_c=DOUBLE,
)
_READINGS_SCHEMA = schema(city=TEXT, date=DATE, fetched_at=TIMESTAMP, **TRACKED_TYPES)
_TEMPERATURES_SCHEMA = schema(
    city=TEXT, date=DATE, fetched_at=TIMESTAMP, is_forecast=BOOLEAN, temp_mean_c=DOUBLE
)


def versions_table(warehouse: Warehouse) -> ChangeLog:
    """Return the SCD Type 2 history of the fetched records, versioned by fetch time."""
    return warehouse.change_log(
        "record_versions", VERSIONS_SCHEMA, [*DAY_KEY, "valid_from"]
    )


def follow_versions(
    stream: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains `versions_table`, applying late-arriving records in fetch-time order.

    Unchanged readings are stored too: one can start a new version if an earlier record arrives late.
    """
    readings = warehouse.change_log(
        "record_readings", _READINGS_SCHEMA, [*DAY_KEY, "fetched_at"], TRACKED_COLUMNS
    )
    versions = versions_table(warehouse)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        readings.put(
            nullify_non_finite_measures(batch).withColumn(
                "temp_mean_c", filled_mean_temperature()
            ),
            batch_id,
        )
        affected_keys = materialize(batch.select(*DAY_KEY).distinct(), "touched-days")
        months = versions.table.partitions_of(affected_keys)
        city_filter = cities_of(affected_keys)

        def filter_to_affected_keys(df: DataFrame) -> DataFrame:
            return join_skewed(city_filter(df), affected_keys, DAY_KEY, "left_semi")

        rebuilt_versions = build_version_history(
            readings.read(months, filter_to_affected_keys),
            DAY_KEY,
            "fetched_at",
            TRACKED_COLUMNS,
        )
        existing_versions = versions.read(months, filter_to_affected_keys)
        versions.put(
            versions.changes(
                existing_versions,
                rebuilt_versions.withColumn("weather_key", weather_key()),
            ),
            batch_id,
        )

    return start(stream, warehouse, "record_versions", process_batch, every)


def forecast_errors_table(warehouse: Warehouse) -> Table:
    """Return the table that pairs each forecast temperature with each later observation for its city and date."""
    return warehouse.table("forecast_errors", FORECAST_ERRORS_SCHEMA, BY_MONTH)


def follow_forecast_errors(
    stream: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    max_wait_days: int = MAX_WAIT_DAYS,
) -> StreamingQuery:
    """Append each forecast-observation pair to `forecast_errors_table` exactly once, when both records have arrived."""
    temperatures = warehouse.table(
        "record_temperatures", _TEMPERATURES_SCHEMA, BY_MONTH_AND_CITY
    )
    errors = forecast_errors_table(warehouse)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = batch.filter(finite_or_null("temp_mean_c").isNotNull()).select(
            *_TEMPERATURES_SCHEMA.names
        )
        existing = cities_of(incoming)(
            temperatures.read(temperatures.partitions_of(incoming))
        )
        new_rows = materialize(
            incoming.distinct().join(existing, _TEMPERATURES_SCHEMA.names, "left_anti"),
            "fresh-temperatures",
        )
        all_rows = existing.unionByName(new_rows)
        is_hot_key = F.xxhash64(*DAY_KEY).isin(find_hot_key_hashes(all_rows, DAY_KEY))
        pairs = _join_forecasts_to_observations(
            new_rows, all_rows, max_wait_days, is_hot_key
        ).unionByName(
            _join_forecasts_to_observations(
                existing, new_rows, max_wait_days, is_hot_key
            )
        )
        # Write the pairs first: once the temperatures are stored, a retried batch no longer treats them as new.
        append_idempotent(errors, pairs, batch_id)
        append_idempotent(temperatures, new_rows, batch_id)

    return start(stream, warehouse, "forecast_errors", process_batch, every)


def _join_forecasts_to_observations(
    forecast_source: DataFrame,
    observation_source: DataFrame,
    max_wait_days: int,
    is_hot_key: Column,
) -> DataFrame:
    """Range join using time buckets of `max_wait_days`, so a forecast matches only its own bucket and the next."""
    max_wait_micros = max_wait_days * SECONDS_PER_DAY * 1_000_000
    time_bucket = F.floor(F.unix_micros("fetched_at") / max_wait_micros)
    forecasts = forecast_source.filter("is_forecast").select(
        *DAY_KEY,
        F.explode(F.array(time_bucket, time_bucket + 1)).alias("period"),
        F.col("fetched_at").alias("forecast_at"),
        F.col("temp_mean_c").alias("forecast_temp_c"),
    )
    observations = observation_source.filter("NOT is_forecast").select(
        *DAY_KEY,
        time_bucket.alias("period"),
        F.col("fetched_at").alias("observed_at"),
        F.col("temp_mean_c").alias("observed_temp_c"),
    )
    return (
        join_salted(forecasts, observations, [*DAY_KEY, "period"], is_hot_key)
        .filter(
            (F.unix_micros("observed_at") - F.unix_micros("forecast_at")).between(
                1, max_wait_micros
            )
        )
        .withColumn("temp_error_c", F.col("forecast_temp_c") - F.col("observed_temp_c"))
    )
