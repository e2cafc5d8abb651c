-- uses: daily_metrics
SELECT
    city, date, if(temp_anomaly_zscore > 0, 'warm', 'cold') AS kind, is_forecast, temp_mean_c, temp_anomaly_c,
    temp_anomaly_zscore
FROM daily_metrics
WHERE abs(temp_anomaly_zscore) >= 3
