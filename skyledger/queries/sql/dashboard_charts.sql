-- uses: daily_metrics
WITH asked AS (
    SELECT DISTINCT
        request_id, chart, start_date, end_date,
        unnest(if(len(cities) > 0, cities, (SELECT list(DISTINCT city) FROM weather_daily))) AS city
    FROM chart_requests
    WHERE chart IN ('daily_mean', 'moving_avg', 'rolling_rain', 'anomaly', 'dry_spell')
)
SELECT
    request_id, chart, date, city,
    CASE chart
        WHEN 'daily_mean' THEN temp_mean_c
        WHEN 'moving_avg' THEN temp_mean_ma_7d_c
        WHEN 'rolling_rain' THEN precip_rolling_7d_mm
        WHEN 'anomaly' THEN temp_anomaly_c
        ELSE dry_spell_length_days
    END AS value
FROM asked JOIN daily_metrics USING (city)
WHERE (date < start_date OR date >= end_date) IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY date, city) <= 5000
