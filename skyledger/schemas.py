"""Column lists and schema definitions for the inputs and the main tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
COORDINATE = DecimalType(9, 6)

DAY_KEY = ("city", "date")
LOCATION_COLUMNS = ("latitude", "longitude", "timezone")
MEASURES = (
    "temp_max_c",
    "temp_min_c",
    "temp_mean_c",
    "precipitation_mm",
    "rain_mm",
    "precipitation_hours",
    "wind_speed_max_kmh",
)
# Columns that describe the day's weather, as opposed to lineage metadata.
READINGS = (*MEASURES, "weather_code", "is_forecast")
# A change in any of these columns creates a new version in the history table (SCD Type 2).
TRACKED_COLUMNS = (
    "temp_max_c",
    "temp_min_c",
    "temp_mean_c",
    "precipitation_mm",
    "is_forecast",
)

# Maps the weather API's daily variables to column names.
API_VARIABLE_COLUMNS = {
    "temperature_2m_max": "temp_max_c",
    "temperature_2m_min": "temp_min_c",
    "temperature_2m_mean": "temp_mean_c",
    "precipitation_sum": "precipitation_mm",
    "rain_sum": "rain_mm",
    "precipitation_hours": "precipitation_hours",
    "wind_speed_10m_max": "wind_speed_max_kmh",
    "weather_code": "weather_code",
}
HTTP_OK = 200

# Maximum lengths of the raw table's string columns, in Unicode code points.
MAX_NAME_LENGTH = 50
MAX_RUN_ID_LENGTH = 250


def schema(**columns: DataType) -> StructType:
    """Build a schema from `name=type` pairs, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_READING_TYPES = {
    **dict.fromkeys(MEASURES, DOUBLE),
    "weather_code": LONG,
    "is_forecast": BOOLEAN,
}
TRACKED_TYPES = {name: _READING_TYPES[name] for name in TRACKED_COLUMNS}

REGISTRY_SCHEMA = schema(
    entry_id=LONG, city=TEXT, latitude=TEXT, longitude=TEXT, timezone=TEXT
)
RUNS_SCHEMA = schema(
    run_id=TEXT,
    run_type=TEXT,
    started_at=TIMESTAMP,
    past_days=INT,
    forecast_days=INT,
    stage=TEXT,
)
RESPONSES_SCHEMA = schema(
    response_id=LONG,
    run_id=TEXT,
    city=TEXT,
    attempt=INT,
    fetched_at=TIMESTAMP,
    status=INT,
    body=TEXT,
)
CODES_SCHEMA = schema(weather_code=LONG, description=TEXT, category=TEXT)
CHART_REQUESTS_SCHEMA = schema(
    request_id=LONG,
    requested_at=TIMESTAMP,
    chart=TEXT,
    cities=ArrayType(TEXT),
    start_date=DATE,
    end_date=DATE,
)
BATCHES_SCHEMA = schema(
    run_id=TEXT,
    city=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    timezone=TEXT,
    date=DATE,
    **_READING_TYPES,
    fetched_at=TIMESTAMP,
)
RAW_SCHEMA = schema(
    city=TEXT,
    latitude=COORDINATE,
    longitude=COORDINATE,
    timezone=TEXT,
    date=DATE,
    **_READING_TYPES,
    load_run_id=TEXT,
    loaded_at=TIMESTAMP,
)
HISTORY_SCHEMA = schema(
    weather_key=TEXT,
    city=TEXT,
    date=DATE,
    **TRACKED_TYPES,
    loaded_at=TIMESTAMP,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
)
METRICS_SCHEMA = schema(
    weather_key=TEXT,
    city=TEXT,
    date=DATE,
    latitude=COORDINATE,
    longitude=COORDINATE,
    timezone=TEXT,
    is_forecast=BOOLEAN,
    is_missing_day=BOOLEAN,
    temp_max_c=DOUBLE,
    temp_min_c=DOUBLE,
    temp_mean_c=DOUBLE,
    diurnal_range_c=DOUBLE,
    precipitation_mm=DOUBLE,
    rain_mm=DOUBLE,
    precipitation_hours=DOUBLE,
    wind_speed_max_kmh=DOUBLE,
    weather_code=LONG,
    weather_description=TEXT,
    weather_category=TEXT,
    is_wet_day=BOOLEAN,
    temp_mean_ma_7d_c=DOUBLE,
    temp_mean_ma_30d_c=DOUBLE,
    temp_baseline_30d_c=DOUBLE,
    temp_anomaly_c=DOUBLE,
    temp_anomaly_zscore=DOUBLE,
    precip_rolling_7d_mm=DOUBLE,
    precip_rolling_30d_mm=DOUBLE,
    wet_days_30d=LONG,
    dry_spell_length_days=LONG,
)
SUMMARY_SCHEMA = schema(
    city=TEXT,
    first_observed_date=DATE,
    last_observed_date=DATE,
    observed_days_total=LONG,
    observed_days_30d=LONG,
    avg_temp_30d_c=DOUBLE,
    max_temp_30d_c=DOUBLE,
    min_temp_30d_c=DOUBLE,
    total_precip_30d_mm=DOUBLE,
    wet_days_30d=LONG,
    latest_temp_ma_7d_c=DOUBLE,
    latest_temp_anomaly_c=DOUBLE,
    current_dry_spell_days=LONG,
    longest_dry_spell_days=LONG,
    forecast_days=LONG,
    forecast_avg_temp_c=DOUBLE,
    forecast_max_temp_c=DOUBLE,
    forecast_total_precip_mm=DOUBLE,
    forecast_max_dry_spell_days=LONG,
    updated_at=TIMESTAMP,
)
# The digest distinguishes a redelivered batch from a modified one. `raw_version` is null if no rows changed.
LEDGER_SCHEMA = schema(
    run_id=TEXT,
    city=TEXT,
    outcome=TEXT,
    first_date=DATE,
    last_date=DATE,
    batch_rows=LONG,
    deleted_rows=LONG,
    inserted_rows=LONG,
    digest=LONG,
    raw_version=LONG,
)
