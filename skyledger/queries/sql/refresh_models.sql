-- uses: quality_test_suite, stage_daily, daily_metrics, city_figures, snapshot_history
WITH failed AS (
    SELECT count(*) AS tests FROM quality_test_suite WHERE NOT passed
), history AS (
    SELECT city FROM weather_history WHERE (FROM failed) > 0
    UNION ALL SELECT city FROM snapshot_history WHERE (FROM failed) = 0
), relations AS (
    SELECT 'codes' AS relation, count(*) AS row_count, NULL AS city_count FROM weather_codes
    UNION ALL SELECT 'staging', count(*), count(DISTINCT city) FROM stage_daily
    UNION ALL SELECT 'metrics', count(*), count(DISTINCT city) FROM daily_metrics
    UNION ALL SELECT 'summary', count(*), count(DISTINCT city) FROM city_figures
    UNION ALL SELECT 'history', count(*), count(DISTINCT city) FROM history
)
SELECT
    relation, if(relation = 'history' AND (FROM failed) > 0, 'skipped', 'written') AS status, row_count, city_count,
    (FROM failed) AS failed_tests
FROM relations
