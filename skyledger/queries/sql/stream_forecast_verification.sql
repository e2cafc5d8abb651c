WITH readings AS (
    SELECT DISTINCT city, date, fetched_at, is_forecast, temp_mean_c FROM weather_batches WHERE isfinite(temp_mean_c)
)
SELECT
    city, date, said.fetched_at AS forecast_at, seen.fetched_at AS observed_at, said.temp_mean_c AS forecast_temp_c,
    seen.temp_mean_c AS observed_temp_c, forecast_temp_c - observed_temp_c AS temp_error_c
FROM readings AS said JOIN readings AS seen USING (city, date)
WHERE said.is_forecast AND NOT seen.is_forecast
    AND observed_at > forecast_at AND observed_at <= forecast_at + to_hours(17 * 24)
