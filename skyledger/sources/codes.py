"""The weather code lookup table, built from the standard WMO codes or a custom CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import CODES_SCHEMA

# The WMO weather interpretation codes returned by the API, as (code, description, category).
WMO_CODES = (
    (0, "Clear sky", "Clear"),
    (1, "Mainly clear", "Clear"),
    (2, "Partly cloudy", "Cloudy"),
    (3, "Overcast", "Cloudy"),
    (45, "Fog", "Fog"),
    (48, "Depositing rime fog", "Fog"),
    (51, "Light drizzle", "Drizzle"),
    (53, "Moderate drizzle", "Drizzle"),
    (55, "Dense drizzle", "Drizzle"),
    (56, "Light freezing drizzle", "Drizzle"),
    (57, "Dense freezing drizzle", "Drizzle"),
    (61, "Slight rain", "Rain"),
    (63, "Moderate rain", "Rain"),
    (65, "Heavy rain", "Rain"),
    (66, "Light freezing rain", "Rain"),
    (67, "Heavy freezing rain", "Rain"),
    (71, "Slight snowfall", "Snow"),
    (73, "Moderate snowfall", "Snow"),
    (75, "Heavy snowfall", "Snow"),
    (77, "Snow grains", "Snow"),
    (80, "Slight rain showers", "Rain"),
    (81, "Moderate rain showers", "Rain"),
    (82, "Violent rain showers", "Rain"),
    (85, "Slight snow showers", "Snow"),
    (86, "Heavy snow showers", "Snow"),
    (95, "Thunderstorm", "Thunderstorm"),
    (96, "Thunderstorm with slight hail", "Thunderstorm"),
    (99, "Thunderstorm with heavy hail", "Thunderstorm"),
)


def build_wmo_lookup(spark: SparkSession) -> DataFrame:
    """Build the lookup table from `WMO_CODES`."""
    return spark.createDataFrame(list(WMO_CODES), CODES_SCHEMA)


def read_codes(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 CSV file with the header `weather_code,description,category`.

    Quotes, line breaks and surrounding whitespace in labels are preserved, and empty labels are read as
    empty strings. A mismatched header or a non-integer code raises an error.
    """
    rows = spark.read.csv(
        path,
        CODES_SCHEMA,
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        mode="FAILFAST",
    )
    return rows.fillna("", ["description", "category"])
