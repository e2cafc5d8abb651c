-- uses: finite_versions
SELECT
    weather_key, said.valid_from AS issued_at, said.city, said.date,
    (said.date - make_timestamp(epoch_us(said.valid_from))::DATE)::INTEGER AS lead_days,
    said.temp_mean_c AS forecast_temp_c, seen.temp_mean_c AS observed_temp_c,
    forecast_temp_c - observed_temp_c AS temp_error_c,
    said.precipitation_mm AS forecast_precip_mm, seen.precipitation_mm AS observed_precip_mm,
    forecast_precip_mm - observed_precip_mm AS precip_error_mm
FROM finite_versions AS said
JOIN (SELECT DISTINCT ON (weather_key) * FROM finite_versions WHERE NOT is_forecast ORDER BY valid_from DESC) AS seen
    USING (weather_key)
WHERE said.is_forecast AND said.valid_from < seen.valid_from
