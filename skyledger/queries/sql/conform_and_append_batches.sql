-- uses: judged_records
SELECT
    city, round(COLUMNS('itude$')::DECIMAL(16, 12), 6)::DECIMAL(9, 6), timezone, date,
    if(isfinite(COLUMNS('_(c|mm|hours|kmh)$')), COLUMNS('_(c|mm|hours|kmh)$'), NULL),
    weather_code, is_forecast, run_id AS load_run_id, started_at AS loaded_at
FROM judged_records
WHERE reason IS NULL
