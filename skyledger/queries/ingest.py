"""Queries for the city registry, weather API requests and API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.ingest import ingest, rejections, screen_responses
from skyledger.plans import registry, responses
from skyledger.plans.runs import FETCHED, of_runs, service_requests
from skyledger.queries.inputs import (
    read_valid_cities,
    create_deduplicated_warehouse,
    read_runs_at_stage,
)
from skyledger.sources import service
from skyledger.sources.inputs import read_input
from skyledger.sources.warehouse import Warehouse


def check_city_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation errors in the city registry, before any API request is made."""
    return registry.validate_registry(read_input(spark, data_dir, "city_registry"))


def registry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the registry with the stored series, classifying cities as new, unlisted, moved or unchanged."""
    return registry.reconcile_registry(
        read_valid_cities(spark, data_dir), read_input(spark, data_dir, "weather_daily")
    )


def fetch_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay one request per fetched run and city against the response log, with retries, and save the results."""
    requests = service_requests(
        read_runs_at_stage(spark, data_dir, FETCHED), read_valid_cities(spark, data_dir)
    )
    log_df = read_input(spark, data_dir, "api_responses")
    attempts_df = service.call_service(
        service.with_logged_responses(requests, log_df),
        service.replay,
        service.REPLAY_POLICY,
    )
    return Warehouse.scratch(spark).publish(
        "fetched",
        service.with_logged_bodies(service.get_final_attempts(attempts_df), log_df),
    )


def check_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the final response per run and city: failed request, malformed JSON, invalid arrays or dates, or valid."""
    validated_df = responses.judge(_read_final_responses(spark, data_dir))
    return validated_df.select(
        "run_id", "city", "response_id", "status", "verdict", "excerpt"
    )


def check_response_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variables in each response that are missing or have the wrong array length."""
    return responses.list_length_problems(read_input(spark, data_dir, "api_responses"))


def flatten_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid responses to one record per run, city and date, flagging forecasts by local time."""
    responses_df = responses.with_listed_position(
        _read_final_responses(spark, data_dir), read_valid_cities(spark, data_dir)
    )
    return responses.flatten(responses.judge(responses_df))


def fetch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requested days received per run and registered city, so incomplete fetches can be retried."""
    requests = service_requests(
        read_runs_at_stage(spark, data_dir, FETCHED), read_valid_cities(spark, data_dir)
    )
    return responses.coverage(
        requests, responses.judge(_read_final_responses(spark, data_dir))
    )


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final responses of fetched runs that ingestion rejects, with the rejection reason."""
    pending_df = of_runs(
        _read_final_responses(spark, data_dir),
        read_runs_at_stage(spark, data_dir, FETCHED),
    )
    return rejections(screen_responses(pending_df, read_valid_cities(spark, data_dir)))


def ingest_fetched_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ingestion on the responses of all fetched runs and return the raw table."""
    warehouse = create_deduplicated_warehouse(spark, data_dir)
    registry_df = read_input(spark, data_dir, "city_registry")
    log_df = read_input(spark, data_dir, "api_responses")
    ingest(warehouse, registry_df, log_df, read_runs_at_stage(spark, data_dir, FETCHED))
    return warehouse.raw.read()


def _read_final_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.deciding_responses(read_input(spark, data_dir, "api_responses"))
