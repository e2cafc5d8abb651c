-- uses: calendar_gap_fill, temperature_moving_averages, temperature_anomaly, rolling_precipitation, dry_spell_length
SELECT
    days.* EXCLUDE (is_wet_day) REPLACE (
        round(temp_mean_c::DECIMAL(38, 9), 2)::DOUBLE AS temp_mean_c,
        round(diurnal_range_c::DECIMAL(38, 9), 2)::DOUBLE AS diurnal_range_c
    ),
    description AS weather_description, category AS weather_category, days.is_wet_day,
    temp_mean_ma_7d_c, temp_mean_ma_30d_c, temp_baseline_30d_c, temp_anomaly_c, temp_anomaly_zscore,
    precip_rolling_7d_mm, precip_rolling_30d_mm, wet_days_30d, dry_spell_length_days
FROM calendar_gap_fill AS days
JOIN temperature_moving_averages USING (city, date)
JOIN temperature_anomaly USING (city, date)
JOIN rolling_precipitation USING (city, date)
JOIN dry_spell_length USING (city, date)
LEFT JOIN weather_codes USING (weather_code)
