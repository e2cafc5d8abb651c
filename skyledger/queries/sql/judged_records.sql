SELECT
    records.*,
    CASE
        WHEN length(city) > 50 OR length(timezone) > 50 THEN 'too_long'
        WHEN greatest(abs(latitude), abs(longitude)) >= 999.9999995 THEN 'bad_coordinate'
        WHEN length(run_id) > 250 THEN 'run_id_too_long'
        WHEN started_at IS NULL THEN 'unknown_run'
    END AS reason,
    started_at
FROM weather_batches AS records LEFT JOIN load_runs USING (run_id)
