-- uses: finite_raw_rows
SELECT DISTINCT ON (city, date) *
FROM finite_raw_rows
-- DuckDB sorts nulls last in either direction.
ORDER BY
    loaded_at DESC, load_run_id DESC, latitude DESC, longitude DESC, timezone DESC,
    temp_max_c DESC, temp_min_c DESC, temp_mean_c DESC, precipitation_mm DESC, rain_mm DESC,
    precipitation_hours DESC, wind_speed_max_kmh DESC, weather_code DESC, is_forecast DESC
