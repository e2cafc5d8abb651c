-- uses: stage_daily
SELECT city, min(date) AS start_date, max(date) AS end_date, count(*) AS readings, temp_max_c, temp_min_c
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY city ORDER BY date)
            - row_number() OVER (PARTITION BY city, temp_max_c, temp_min_c ORDER BY date) AS run
    FROM stage_daily
    WHERE NOT is_forecast AND temp_max_c IS NOT NULL AND temp_min_c IS NOT NULL
)
GROUP BY city, temp_max_c, temp_min_c, run
HAVING readings >= 7
