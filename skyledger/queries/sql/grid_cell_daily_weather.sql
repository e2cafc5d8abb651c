-- uses: observed_metrics
SELECT
    floor(latitude)::INTEGER AS cell_latitude, floor(longitude)::INTEGER AS cell_longitude, date, count(*) AS cities,
    count(*) FILTER (is_wet_day) AS wet_cities, avg(temp_mean_c) AS avg_temp_c, avg(temp_anomaly_c) AS avg_anomaly_c,
    max(precip_rolling_7d_mm) AS max_precip_7d_mm, max(dry_spell_length_days) AS max_dry_spell_days
FROM observed_metrics
GROUP BY ALL
