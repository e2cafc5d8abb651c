-- uses: valid_cities
SELECT
    run_id, city, latitude, longitude, timezone,
    ifnull(past_days, 90) AS past_days, ifnull(forecast_days, 7) AS forecast_days
FROM valid_cities JOIN load_runs ON stage = 'fetched'
