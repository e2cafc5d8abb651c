-- uses: calendar_gap_fill
WITH baselines AS (
    SELECT
        city, date, temp_mean_c,
        CASE WHEN count(*) OVER earlier = 30 AND count(temp_mean_c) OVER earlier >= 20
            THEN list(temp_mean_c) OVER earlier END AS baseline
    FROM calendar_gap_fill
    WINDOW earlier AS (PARTITION BY city ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
), unrounded AS (
    SELECT
        city, date, list_avg(baseline) AS temp_baseline_30d_c, temp_mean_c - temp_baseline_30d_c AS temp_anomaly_c,
        CASE WHEN list_min(baseline) < list_max(baseline)
            THEN temp_anomaly_c / list_stddev_samp(baseline) END AS temp_anomaly_zscore
    FROM baselines
)
SELECT city, date, round(COLUMNS('^temp_')::DECIMAL(38, 9), 2)::DOUBLE FROM unrounded
