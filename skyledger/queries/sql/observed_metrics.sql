-- uses: daily_metrics
SELECT * FROM daily_metrics WHERE NOT (is_forecast OR is_missing_day)
