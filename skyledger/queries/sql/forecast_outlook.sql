-- uses: daily_metrics, observed_metrics
SELECT
    city, min(date) AS first_date, max(date) AS last_date, count(*) AS forecast_days,
    round(avg(temp_mean_c)::DECIMAL(38, 9), 2)::DOUBLE AS avg_temp_c,
    round(avg(temp_anomaly_c)::DECIMAL(38, 9), 2)::DOUBLE AS avg_anomaly_c, max(temp_max_c) AS max_temp_c,
    round(sum(precipitation_mm)::DECIMAL(38, 9), 2)::DOUBLE AS total_precip_mm,
    max(dry_spell_length_days) AS max_dry_spell_days, min(date) FILTER (is_wet_day) AS next_wet_date
FROM daily_metrics LEFT JOIN (SELECT city, max(date) AS observed_until FROM observed_metrics GROUP BY ALL) USING (city)
WHERE is_forecast AND (date <= observed_until) IS NOT TRUE
GROUP BY city
