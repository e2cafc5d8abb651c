SELECT
    run_id,
    CASE
        WHEN count(city) = 0 THEN 'empty'
        WHEN max(greatest(length(city), length(timezone))) > 50 OR length(run_id) > 250 THEN 'too_long'
        WHEN max(greatest(abs(latitude), abs(longitude))) >= 999.9999995 THEN 'bad_coordinate'
        WHEN count(DISTINCT (city, date)) < count(*) THEN 'duplicate_keys'
        ELSE 'committed'
    END AS outcome,
    count(DISTINCT city) AS cities, count(city) AS batch_rows, count(*) FILTER (is_forecast) AS forecast_rows,
    row_number() OVER (ORDER BY started_at, run_id) AS turn
FROM load_runs LEFT JOIN weather_batches USING (run_id)
WHERE stage = 'transformed'
GROUP BY run_id, started_at
