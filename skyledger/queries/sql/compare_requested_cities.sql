-- uses: observed_metrics
WITH named AS (
    SELECT DISTINCT request_id, unnest(cities) AS city FROM chart_requests
), pairs AS (
    SELECT a.city AS city_a, b.city AS city_b, count(*) AS requests
    FROM named AS a JOIN named AS b ON a.request_id = b.request_id AND a.city < b.city
    GROUP BY ALL
)
SELECT
    city_a, city_b, requests, count(b.date) AS shared_days,
    count(*) FILTER (a.is_wet_day AND b.is_wet_day) AS both_wet_days,
    avg(a.temp_mean_c - b.temp_mean_c) AS mean_temp_gap_c,
    CASE WHEN count(DISTINCT a.temp_anomaly_c) FILTER (b.temp_anomaly_c IS NOT NULL) > 1
            AND count(DISTINCT b.temp_anomaly_c) FILTER (a.temp_anomaly_c IS NOT NULL) > 1
        THEN corr(a.temp_anomaly_c, b.temp_anomaly_c) END AS anomaly_correlation
FROM pairs
LEFT JOIN observed_metrics AS a ON a.city = city_a
LEFT JOIN observed_metrics AS b ON b.city = city_b AND b.date = a.date
GROUP BY city_a, city_b, requests
