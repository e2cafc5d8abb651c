"""Validation and reconciliation of the manually maintained registry of cities to fetch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.values import all_matching_labels
from skyledger.operators.joins import join_skewed
from skyledger.operators.ranking import deduplicate_by_key
from skyledger.plans.staging import LOAD_PRECEDENCE
from skyledger.schemas import COORDINATE

MIN_CITIES = 2
# Tells the service to infer the time zone from the coordinates.
DEFAULT_TIMEZONE = "auto"
COORDINATE_LIMITS = {"latitude": 90, "longitude": 180}
# Decimal string with optional sign, point, exponent and surrounding spaces. A cast alone would accept "NaN" or "1d".
NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def get_valid_cities(registry_df: DataFrame) -> DataFrame:
    """Return entries with a unique name and in-range coordinates, casting coordinates and defaulting the timezone."""
    return (
        registry_df.filter(_has_city_name())
        .groupBy("city")
        .agg(
            F.count("*").alias("entries"),
            F.max("entry_id").alias("entry_id"),
            F.max(_parse_coordinate("latitude")).alias("latitude"),
            F.max(_parse_coordinate("longitude")).alias("longitude"),
            F.coalesce(F.max("timezone"), F.lit(DEFAULT_TIMEZONE)).alias("timezone"),
        )
        .filter(F.col("entries") == 1)
        .dropna(subset=list(COORDINATE_LIMITS))
        .select("entry_id", "city", "latitude", "longitude", "timezone")
    )


def validate_registry(
    registry_df: DataFrame, min_cities: int = MIN_CITIES
) -> DataFrame:
    """Return one row per entry and validation error, plus a registry-level row if there are too few entries."""
    duplicates_df = (
        registry_df.filter(_has_city_name())
        .groupBy("city")
        .count()
        .filter(F.col("count") > 1)
    )
    errors = all_matching_labels(
        {
            "no_name": ~_has_city_name(),
            "duplicate_name": F.col("count").isNotNull(),
            "bad_latitude": _parse_coordinate("latitude").isNull(),
            "bad_longitude": _parse_coordinate("longitude").isNull(),
        }
    )
    joined_df = join_skewed(registry_df, duplicates_df, ["city"], "left")
    entry_errors_df = joined_df.select(
        "entry_id", F.explode(errors).alias("problem"), "city"
    )
    size_error_df = registry_df.groupBy().count().filter(F.col("count") < min_cities)
    return entry_errors_df.unionByName(
        size_error_df.select(F.lit("too_few_cities").alias("problem")),
        allowMissingColumns=True,
    )


def reconcile_registry(cities_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Compare valid cities with each city's latest stored row and classify them as new, unlisted, moved or same."""
    listed_df = cities_df.select(
        "city",
        *[F.col(c).cast(COORDINATE).alias(f"listed_{c}") for c in COORDINATE_LIMITS],
    )
    # Tie-breakers after the coordinates cannot affect the result, so omit them to avoid reading those columns.
    precedence = ("date", *LOAD_PRECEDENCE[: LOAD_PRECEDENCE.index("longitude") + 1])
    stored_df = deduplicate_by_key(raw_df, ["city"], precedence).select(
        "city",
        *[F.col(c).alias(f"stored_{c}") for c in COORDINATE_LIMITS],
        F.col("date").alias("last_date"),
    )
    state = (
        F.when(F.col("last_date").isNull(), "new")
        .when(F.col("listed_latitude").isNull(), "unlisted")
        .when(
            F.expr(
                "listed_latitude = stored_latitude AND listed_longitude = stored_longitude"
            ),
            "same",
        )
        .otherwise("moved")
    )
    joined_df = listed_df.join(stored_df, "city", "full")
    return joined_df.select("city", state.alias("state"), *joined_df.columns[1:])


def _has_city_name() -> Column:
    return F.col("city").isNotNull() & (F.col("city") != "")


def _parse_coordinate(col_name: str) -> Column:
    """Parse a coordinate as a double, returning null if it is non-numeric or out of range."""
    value = F.when(
        F.col(col_name).rlike(NUMBER_PATTERN), F.col(col_name).try_cast("double")
    )
    return F.when(F.abs(value) <= COORDINATE_LIMITS[col_name], value)
