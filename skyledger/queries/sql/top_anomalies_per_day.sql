-- uses: observed_metrics
SELECT
    date, (row_number() OVER (PARTITION BY date ORDER BY abs(temp_anomaly_zscore) DESC, city))::INTEGER AS position,
    city, temp_mean_c, temp_anomaly_c, temp_anomaly_zscore
FROM observed_metrics
WHERE temp_anomaly_zscore IS NOT NULL
QUALIFY position <= 5
