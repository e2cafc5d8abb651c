-- uses: observed_metrics
SELECT
    city, min(date) AS start_date, max(date) AS end_date, kind, count(*) AS days, avg(temp_anomaly_c) AS mean_anomaly_c,
    if(kind = 'warm', max(temp_anomaly_c), min(temp_anomaly_c)) AS peak_anomaly_c
FROM (
    SELECT
        *, if(temp_anomaly_zscore > 0, 'warm', 'cold') AS kind,
        date - (row_number() OVER (PARTITION BY city, kind ORDER BY date))::INTEGER AS spell
    FROM observed_metrics
    WHERE abs(temp_anomaly_zscore) >= 1.5
)
GROUP BY city, kind, spell
HAVING count(*) >= 3
