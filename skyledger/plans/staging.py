"""The staging model: one clean row per city and date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import month_index
from skyledger.functions.values import finite_or_null
from skyledger.operators.blocks import (
    repartition_by_key,
    deduplicate_by_bucket,
    deduplicate_by_period,
    estimate_task_count,
)
from skyledger.operators.joins import find_hot_key_hashes
from skyledger.operators.ranking import deduplicate_by_key
from skyledger.operators.series import DailySeries
from skyledger.schemas import DAY_KEY, MEASURES, LOCATION_COLUMNS, READINGS
from skyledger.session import materialize_bucketed

CITY_DAYS = DailySeries(("city",))
WET_DAY_MM = 1.0
# Deduplication keeps the latest load per key. The remaining columns are deterministic tie-breakers.
LOAD_PRECEDENCE = ("loaded_at", "load_run_id", *LOCATION_COLUMNS, *READINGS)

STAGED_COLUMNS = (
    *("weather_key", "city", *LOCATION_COLUMNS, "date"),
    *(*MEASURES[:3], "diurnal_range_c", *MEASURES[3:]),
    *("weather_code", "is_wet_day", "is_forecast", "loaded_at"),
)

_FILLED_MEAN_SQL = "coalesce(temp_mean_c, (temp_max_c + temp_min_c) / 2)"


def nullify_non_finite_measures(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite measures with null. Spark would otherwise count NaN as a wet day."""
    return df.withColumns({name: finite_or_null(name) for name in MEASURES})


def get_latest_rows(raw_df: DataFrame) -> DataFrame:
    """Deduplicate by city and date, keeping all columns of the most recently loaded row.

    Each map task emits one row per key, so heavily duplicated keys do not skew the shuffle.
    """
    return deduplicate_by_key(
        nullify_non_finite_measures(raw_df), DAY_KEY, LOAD_PRECEDENCE
    )


def get_latest_rows_by_month(raw_df: DataFrame) -> DataFrame:
    """Deduplicate like `get_latest_rows`, but grouped by month, for jobs that need the full result.

    This shuffles far fewer bytes, but counts `raw_df` eagerly and prevents pushdown of later filters.
    """
    return deduplicate_by_period(
        nullify_non_finite_measures(raw_df),
        DAY_KEY,
        LOAD_PRECEDENCE,
        month_index("date"),
    )


def materialize_latest_by_city(raw_df: DataFrame) -> DataFrame:
    """Materialize the latest rows in the work directory, bucketed so that per-city windows need no further shuffle."""
    num_buckets = estimate_task_count(raw_df.sparkSession, raw_df.count())
    latest_df = deduplicate_by_bucket(
        nullify_non_finite_measures(raw_df), DAY_KEY, LOAD_PRECEDENCE, num_buckets
    )
    return materialize_bucketed(latest_df, "latest-days", "city", num_buckets)


def by_city(days: DataFrame, size: int | None = None) -> DataFrame:
    """Repartition by city using `repartition_by_key`. Assumes only a few rows per city and date."""
    return repartition_by_key(days, "city", size)


def nullify_readings_after(raw_df: DataFrame, last_required_col: str) -> DataFrame:
    """Set the reading columns after `last_required_col` to null, so that Spark neither reads nor shuffles them.

    They only break ties between rows that match on all earlier columns, so the required readings are unaffected.
    """
    unused_cols = READINGS[READINGS.index(last_required_col) + 1 :]
    return raw_df.withColumns(
        {name: F.lit(None).cast(raw_df.schema[name].dataType) for name in unused_cols}
    )


def filled_mean_temperature() -> Column:
    """Return the reported mean temperature, falling back to the midpoint of the daily maximum and minimum."""
    return F.expr(_FILLED_MEAN_SQL)


def derive_staging_columns(df: DataFrame, wet_day_mm: float = WET_DAY_MM) -> DataFrame:
    """Derive the staging columns from raw rows already deduplicated by city and date."""
    return df.selectExpr(*_staged_expressions(wet_day_mm))


def stage(raw_df: DataFrame, wet_day_mm: float = WET_DAY_MM) -> DataFrame:
    """Return one row per city and date, with a key, filled mean temperature, diurnal range and wet-day flag.

    The flag is null when precipitation is unknown. Values are not rounded, and implausible values are retained.
    """
    return derive_staging_columns(get_latest_rows(raw_df), wet_day_mm)


def stage_series(
    days: DataFrame, wet_day_mm: float = WET_DAY_MM, size: int | None = None
) -> DataFrame:
    """Repartition for the metric windows and apply `derive_staging_columns`. The unused `loaded_at` is set to null."""
    series_df = by_city(days.select(*DAY_KEY, *LOCATION_COLUMNS, *READINGS), size)
    return derive_staging_columns(
        series_df.withColumn("loaded_at", F.lit(None).cast("timestamp")), wet_day_mm
    )


def stage_by_city(raw_df: DataFrame) -> DataFrame:
    """Run `stage` with one shuffle and sort that downstream windows reuse, scaling partitions to the row count.

    Only hot keys (heavily duplicated cities) are deduplicated before repartitioning.
    """
    num_partitions = estimate_task_count(raw_df.sparkSession, raw_df.count())
    if hot_key_hashes := find_hot_key_hashes(raw_df, ["city"]):
        is_hot = F.xxhash64("city").isin(hot_key_hashes)
        raw_df = raw_df.filter(~is_hot).unionByName(
            get_latest_rows(raw_df.filter(is_hot))
        )
    return stage(raw_df.repartition(num_partitions, "city"))


def build_staging_sql(
    source: str, wet_day_mm: float = WET_DAY_MM, unique_keys: bool = False
) -> str:
    """Build view SQL equivalent to `stage` over a raw table or subquery. Set `unique_keys` to skip deduplication."""
    measures = ", ".join(
        f"if(abs({name}) < double('inf'), {name}, NULL) AS {name}" for name in MEASURES
    )
    rank = f"row_number() OVER (PARTITION BY {', '.join(DAY_KEY)} ORDER BY {' DESC, '.join(LOAD_PRECEDENCE)} DESC)"
    cleaned_sql = f"SELECT * EXCEPT ({', '.join(MEASURES)}), {measures} FROM {source}"
    ranked_sql = f"SELECT *, {rank} AS position FROM ({cleaned_sql})"
    latest_sql = (
        f"({cleaned_sql})" if unique_keys else f"({ranked_sql}) WHERE position = 1"
    )
    return f"SELECT {', '.join(_staged_expressions(wet_day_mm))} FROM {latest_sql}"


def _staged_expressions(wet_day_mm: float) -> list[str]:
    derived_exprs = {
        "weather_key": "concat(city, '|', string(date))",
        "temp_mean_c": _FILLED_MEAN_SQL,
        "diurnal_range_c": "temp_max_c - temp_min_c",
        "is_wet_day": f"precipitation_mm >= double('{float(wet_day_mm)}')",
    }
    return [
        f"{derived_exprs[name]} AS {name}" if name in derived_exprs else name
        for name in STAGED_COLUMNS
    ]
