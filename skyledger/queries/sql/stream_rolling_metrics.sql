-- uses: daily_metrics
SELECT city, date, is_missing_day, temp_mean_ma_7d_c, precip_rolling_7d_mm FROM daily_metrics
