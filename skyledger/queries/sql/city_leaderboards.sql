-- uses: city_figures
SELECT
    board,
    (row_number() OVER (PARTITION BY board ORDER BY if(board = 'coldest', value, -value), city))::INTEGER AS position,
    city, value, last_observed_date
FROM (
    SELECT
        city, last_observed_date, unnest(['hottest', 'coldest', 'wettest', 'driest', 'warm_anomaly']) AS board,
        unnest([
            avg_temp_30d_c, avg_temp_30d_c, total_precip_30d_mm, current_dry_spell_days, latest_temp_anomaly_c
        ]) AS value
    FROM city_figures
)
WHERE value IS NOT NULL
QUALIFY position <= 10
