"""Command-line interface: `python -m skyledger --help`.

A command exits with 1 when a run was not committed or a data test failed, so a scheduler can alert.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.jobs import ingest, load, refresh, snapshots
from skyledger.jobs.daily import daily_run
from skyledger.plans import charts, runs
from skyledger.plans.loading import COMMITTED
from skyledger.plans.registry import get_valid_cities
from skyledger.queries.catalog import Query, discover_queries
from skyledger.session import (
    LOCAL_WORK_DIR_ENV_VAR,
    build_session,
    discarding_intermediates,
)
from skyledger.sources import service
from skyledger.sources.codes import read_codes, build_wmo_lookup
from skyledger.sources.inputs import stream_files
from skyledger.sources.registry import read_registry
from skyledger.sources.warehouse import Warehouse, read_date_range
from skyledger.streaming import days, records, responses, spells, windows

Options = argparse.Namespace

# Maps each streaming job name to its entry point and input schema.
STREAMS = {
    "responses": (responses.follow_responses, schemas.RESPONSES_SCHEMA),
    "fetch-health": (responses.follow_fetch_health, schemas.RESPONSES_SCHEMA),
    "staged-days": (days.follow_staged_days, schemas.RAW_SCHEMA),
    "rolling-metrics": (windows.follow_rolling_metrics, schemas.RAW_SCHEMA),
    "anomaly-alerts": (windows.follow_anomaly_alerts, schemas.RAW_SCHEMA),
    "dry-spells": (spells.follow_dry_spells, schemas.RAW_SCHEMA),
    "versions": (records.follow_versions, schemas.BATCHES_SCHEMA),
    "forecast-errors": (records.follow_forecast_errors, schemas.BATCHES_SCHEMA),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    if "warehouse" in options:
        os.environ.setdefault(LOCAL_WORK_DIR_ENV_VAR, f"{options.warehouse}/work")
    with (
        nullcontext()
        if options.command is list_queries
        else discarding_intermediates(_get_spark_session())
    ):
        try:
            return options.command(options) or 0
        except (
            FileNotFoundError,
            refresh.DataQualityError,
            snapshots.SnapshotOrderError,
        ) as error:
            raise SystemExit(str(error)) from error


def run_daily(options: Options) -> int:
    """Fetch all cities from the weather API, ingest, rebuild and test the models, and take a snapshot."""
    warehouse = _get_warehouse(options)
    registry_df = read_registry(warehouse.spark, options.cities)
    if options.strict and ingest.report_entries(warehouse, registry_df):
        raise refresh.DataQualityError(
            "Nothing was fetched; the table rejected_entries says what to mend."
        )
    run_df, responses_df = _fetch(warehouse, get_valid_cities(registry_df), options)
    codes_df = _load_codes(warehouse, options)
    settings = _resolve_model_settings(options)
    result = daily_run(
        warehouse,
        registry_df,
        responses_df,
        run_df,
        codes_df,
        options.at,
        options.strict,
        settings,
    )
    return _get_exit_code(result.loads, result.failed_tests)


def fetch_responses(options: Options) -> None:
    """Fetch all cities from the weather API into the `responses` table, without loading the raw table."""
    warehouse = _get_warehouse(options)
    _fetch(warehouse, ingest.read_cities(warehouse, options.cities), options)


def ingest_responses(options: Options) -> int:
    """Load the saved responses of all runs in the 'fetched' stage into the raw table."""
    warehouse = _get_warehouse(options)
    registry_df = read_registry(warehouse.spark, options.cities)
    responses_df = _read_parquet(options.responses, schemas.RESPONSES_SCHEMA)
    pending_runs_df = runs.waiting_runs(
        _read_parquet(options.runs, schemas.RUNS_SCHEMA), runs.FETCHED
    )
    return _get_exit_code(
        ingest.ingest(
            warehouse, registry_df, responses_df, pending_runs_df, options.strict
        )
    )


def load_records(options: Options) -> int:
    """Load flattened records into the raw table."""
    warehouse = _get_warehouse(options)
    batches_df = _read_parquet(options.records, schemas.BATCHES_SCHEMA)
    runs_df = _read_parquet(options.runs, schemas.RUNS_SCHEMA)
    pending_runs_df = runs.waiting_runs(runs_df, runs.TRANSFORMED)
    results = []
    if options.mode == "gated":
        results = load.load_runs(warehouse, batches_df, pending_runs_df)
    elif options.mode == "catch-up":
        results = snapshots.catch_up(warehouse, batches_df, pending_runs_df)
    elif options.mode == "append":
        load.append_batches(warehouse, batches_df, runs_df)
    else:
        load.replace_without_gates(warehouse.raw, batches_df, runs_df)
    return _get_exit_code(results)


def import_tables(options: Options) -> None:
    """Initialize the raw and history tables from Parquet data. Existing tables are skipped."""
    warehouse = _get_warehouse(options)
    for table, path in (
        (warehouse.raw, options.raw),
        (warehouse.history, options.history),
    ):
        if path:
            table.create_if_absent(_read_parquet(path, table.schema))


def repair_raw(options: Options) -> None:
    """Deduplicate the raw table by city and date."""
    load.repair(_get_warehouse(options).raw)


def refresh_models(options: Options) -> int:
    """Rebuild and test the models from the raw table, and take a snapshot if the tests pass."""
    warehouse = _get_warehouse(options)
    codes_df = _load_codes(warehouse, options)
    settings = _resolve_model_settings(options)
    if options.set_aside_failing:
        return int(
            not refresh.refresh_passing(
                warehouse, codes_df, options.at, settings=settings
            ).isEmpty()
        )
    return _get_exit_code(
        [],
        refresh.refresh(
            warehouse, codes_df, options.at, settings=settings
        ).failed_tests,
    )


def update_metrics(options: Options) -> None:
    """Incrementally recompute metrics for the cities affected by loads."""
    warehouse = _get_warehouse(options)
    refresh.update_metrics(
        warehouse, _load_codes(warehouse, options), _resolve_model_settings(options)
    )


def publish_names(options: Options) -> None:
    """Register the main tables and the staging view in the catalog under persistent names for other SQL tools."""
    if not options.namespace:
        raise SystemExit("Say where with --namespace.")
    refresh.publish_names(_get_warehouse(options))


def merge_streamed(options: Options) -> None:
    """Merge the rows accumulated by a running responses stream into the raw table."""
    responses.merge_streamed_rows(_get_warehouse(options))


def follow_stream(options: Options) -> None:
    """Run a streaming job on Parquet files as they arrive in a directory."""
    warehouse = _get_warehouse(options)
    start_query, schema = STREAMS[options.job]
    stream_df = stream_files(warehouse.spark, options.source, schema)
    if start_query is not responses.follow_responses:
        query = start_query(stream_df, warehouse, every=options.every)
    elif options.cities:
        query = start_query(
            stream_df,
            warehouse,
            ingest.read_cities(warehouse, options.cities),
            every=options.every,
        )
    else:
        raise SystemExit("The stream of responses needs --cities.")
    query.awaitTermination()
    if start_query is responses.follow_responses:
        responses.merge_streamed_rows(warehouse)


def show_chart(options: Options) -> None:
    """Output the data points for a dashboard chart."""
    metrics_df = read_date_range(
        _get_warehouse(options).metrics, options.start, options.end
    )
    _write_or_show(
        charts.build_chart_series(
            metrics_df, options.chart, options.city, options.start, options.end
        ),
        options,
    )


def show_table(options: Options) -> None:
    """Output the current rows of a warehouse table."""
    _write_or_show(_get_warehouse(options).read(options.table), options)


def run_sql(options: Options) -> None:
    """Run Spark SQL over the views weather_raw, _staging, _codes, _metrics, _summary and _history."""
    warehouse = _get_warehouse(options)
    refresh.publish_views(warehouse)
    _write_or_show(warehouse.spark.sql(options.statement), options)


def list_unused(options: Options) -> None:
    """List a table's directories that its latest versions no longer reference. Nothing is deleted."""
    for directory in (
        _get_warehouse(options)
        .open(options.table)
        .unused_folders(options.keep_versions)
    ):
        print(directory)


def run_query(options: Options) -> None:
    """Run a built-in query on a directory of input tables."""
    query = discover_queries()[options.name]
    defaults, kwargs = _get_query_defaults(query), {}
    for name, text in options.set:
        if name not in defaults:
            raise SystemExit(
                f"{options.name} has no parameter {name}, only {list(defaults)}."
            )
        param_type = type(defaults[name])
        kwargs[name] = {datetime: _parse_timestamp, date: date.fromisoformat}.get(
            param_type, param_type
        )(text)
    _write_or_show(query(_get_spark_session(), options.data, **kwargs), options)


def list_queries(_: Options) -> None:
    """List the built-in queries and their parameters."""
    for name, query in discover_queries().items():
        print(
            f"{name}: {inspect.getdoc(query)}",
            *[f"[{key} {value}]" for key, value in _get_query_defaults(query).items()],
        )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Daily weather series on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Options], int | None], *option_groups: Callable
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for add_options in option_groups:
            add_options(subparser.add_argument)
        return subparser.add_argument

    add_command(
        "run",
        run_daily,
        _add_warehouse_options,
        _add_fetch_options,
        _add_time_option,
        _add_strict_option,
        _add_model_options,
    )
    add_command(
        "fetch",
        fetch_responses,
        _add_warehouse_options,
        _add_fetch_options,
        _add_time_option,
    )

    add = add_command(
        "ingest", ingest_responses, _add_warehouse_options, _add_strict_option
    )
    add("--cities", required=True, help="JSON city list")
    add("--responses", required=True, help="Parquet log of responses")
    add("--runs", required=True, help="Parquet table of runs")

    add = add_command("load", load_records, _add_warehouse_options)
    add("--records", required=True, help="Parquet table of flattened records")
    add("--runs", required=True, help="Parquet table of runs")
    add(
        "--mode",
        choices=("gated", "catch-up", "append", "replace"),
        default="gated",
        help="commit each waiting run behind the gates; also snapshot after each; or append or replace without gates",
    )

    add = add_command("import", import_tables, _add_warehouse_options)
    add("--raw", help="Parquet rows for the raw table")
    add("--history", help="Parquet versions for the history")
    add_command("repair", repair_raw, _add_warehouse_options)

    add = add_command(
        "refresh",
        refresh_models,
        _add_warehouse_options,
        _add_model_options,
        _add_time_option,
    )
    add(
        "--set-aside-failing",
        action="store_true",
        help="snapshot the cities that pass even if others fail",
    )
    add_command(
        "update-metrics", update_metrics, _add_warehouse_options, _add_model_options
    )
    add_command("publish-names", publish_names, _add_warehouse_options)
    add_command("merge-streamed", merge_streamed, _add_warehouse_options)

    add = add_command("stream", follow_stream, _add_warehouse_options)
    add("job", choices=STREAMS)
    add("--source", required=True, help="folder in which files arrive")
    add(
        "--every",
        help="keep running at an interval such as '1 minute', instead of ending with the backlog",
    )
    add("--cities", help="JSON city list, for the stream of responses")

    add = add_command("chart", show_chart, _add_warehouse_options, _add_output_options)
    add("chart", choices=charts.CHARTS)
    add(
        "--city",
        action="append",
        default=[],
        help="may be repeated; all cities if left out",
    )
    add("--start", type=date.fromisoformat, help="first date")
    add("--end", type=date.fromisoformat, help="the day after the last date")

    add = add_command("show", show_table, _add_warehouse_options, _add_output_options)
    add("table")
    add = add_command("sql", run_sql, _add_warehouse_options, _add_output_options)
    add("statement")
    add = add_command("unused-folders", list_unused, _add_warehouse_options)
    add("table")
    add("--keep-versions", type=int, default=2)

    add = add_command("query", run_query, _add_output_options)
    add(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="see the command 'queries'",
    )
    add("--data", required=True, help="folder of input tables")
    add(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("PARAMETER", "VALUE"),
        help="may be repeated",
    )
    add_command("queries", list_queries)
    return parser


def _add_warehouse_options(add: Callable) -> None:
    add(
        "--warehouse",
        required=True,
        help="folder of the tables, on storage that all executors share",
    )
    add(
        "--namespace",
        help="catalog namespace in which to keep views of the main tables current",
    )


def _add_fetch_options(add: Callable) -> None:
    add("--cities", required=True, help="JSON city list")
    add("--url", default=service.DEFAULT_URL)
    add(
        "--run-id",
        help="by default one id per UTC date, so that a second call on a day resumes the first",
    )
    add("--past-days", type=int, default=runs.DEFAULT_PAST_DAYS)
    add("--forecast-days", type=int, default=runs.DEFAULT_FORECAST_DAYS)
    add(
        "--tasks",
        type=int,
        default=ingest.FETCH_TASKS,
        help="tasks that call the service at the same time",
    )


def _add_time_option(add: Callable) -> None:
    add(
        "--at",
        type=_parse_timestamp,
        default=datetime.now(UTC),
        help="ISO time of the run, UTC unless it says otherwise",
    )


def _add_strict_option(add: Callable) -> None:
    add(
        "--strict",
        action="store_true",
        help="refuse a whole run for one bad entry or response",
    )


def _add_model_options(add: Callable) -> None:
    add(
        "--codes",
        help="CSV lookup of weather codes; by default that of the last build, or the WMO list",
    )
    add(
        "--wet-day-mm",
        type=float,
        help="precipitation from which a day is wet; by default as last built, or 1.0",
    )
    add(
        "--min-values",
        type=int,
        help="temperatures that a 30-day mean needs; by default as last built, or 20",
    )


def _add_output_options(add: Callable) -> None:
    add(
        "--output",
        help="write all rows as Parquet to this new folder instead of showing some",
    )
    add("--rows", type=int, default=20, help="rows to show")


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _get_query_defaults(query: Query) -> dict[str, date | float]:
    """Return the defaults of the query parameters that can be set from the command line."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(query).parameters.items()
    }
    return {
        name: value
        for name, value in defaults.items()
        if isinstance(value, date | int | float)
    }


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _get_warehouse(options: Options) -> Warehouse:
    return Warehouse(_get_spark_session(), options.warehouse, options.namespace)


def _read_parquet(path: str, schema: StructType) -> DataFrame:
    return _get_spark_session().read.schema(schema).parquet(path)


def _load_codes(warehouse: Warehouse, options: Options) -> DataFrame:
    if options.codes:
        return read_codes(warehouse.spark, options.codes)
    return (
        warehouse.codes.read()
        if warehouse.codes.exists()
        else build_wmo_lookup(warehouse.spark)
    )


def _resolve_model_settings(options: Options) -> refresh.ModelSettings:
    overrides = {
        name: value
        for name in ("wet_day_mm", "min_values")
        if (value := getattr(options, name)) is not None
    }
    return replace(refresh.ModelSettings.stored(_get_warehouse(options)), **overrides)


def _fetch(
    warehouse: Warehouse, cities_df: DataFrame, options: Options
) -> tuple[DataFrame, DataFrame]:
    """Fetch the responses for a single run and return the run and its responses."""
    run_id = options.run_id or f"daily-{options.at.astimezone(UTC):%Y-%m-%d}"
    row = (
        run_id,
        "manual" if options.run_id else "scheduled",
        options.at,
        options.past_days,
        options.forecast_days,
    )
    run_df = warehouse.spark.createDataFrame(
        [(*row, runs.FETCHED)], schemas.RUNS_SCHEMA
    )
    client = service.HttpService(options.url)
    return run_df, ingest.fetch(
        warehouse, cities_df, run_df, client, tasks=options.tasks
    )


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _get_exit_code(
    load_results: Sequence[load.LoadResult], failed_tests: Sequence[str] = ()
) -> int:
    return int(
        bool(failed_tests)
        or any(result.outcome != COMMITTED for result in load_results)
    )
