-- uses: daily_metrics
SELECT
    city, date_trunc('week', date)::DATE AS week_start, count(*) AS days, avg(temp_mean_c) AS daily_mean,
    avg(temp_mean_ma_7d_c) AS moving_avg, max(precip_rolling_7d_mm) AS rolling_rain, avg(temp_anomaly_c) AS anomaly,
    max(dry_spell_length_days) AS dry_spell
FROM daily_metrics
GROUP BY ALL
