SELECT
    city, latitude, longitude, timezone, date,
    if(isfinite(COLUMNS('_(c|mm|hours|kmh)$')), COLUMNS('_(c|mm|hours|kmh)$'), NULL),
    weather_code, is_forecast, load_run_id, loaded_at
FROM weather_daily
