-- uses: forecast_observation_pairs
SELECT
    lead_days,
    count(*) FILTER (forecast_precip_mm >= 1 AND observed_precip_mm >= 1) AS hits,
    count(*) FILTER (observed_precip_mm >= 1) - hits AS misses,
    count(*) FILTER (forecast_precip_mm >= 1) - hits AS false_alarms,
    count(*) - hits - misses - false_alarms AS correct_dry,
    hits / nullif(hits + misses, 0) AS detection_rate,
    false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio,
    hits / nullif(hits + misses + false_alarms, 0) AS threat_score
FROM forecast_observation_pairs
WHERE precip_error_mm IS NOT NULL
GROUP BY lead_days
