-- uses: calendar_gap_fill
WITH readings AS (
    SELECT city, date, 'wind_speed_max_kmh' AS measure, 7 AS window_days, wind_speed_max_kmh AS x FROM calendar_gap_fill
    UNION ALL SELECT city, date, 'temp_mean_c', 30, temp_mean_c FROM calendar_gap_fill
    UNION ALL SELECT city, date, 'precipitation_hours', 90, precipitation_hours FROM calendar_gap_fill
)
SELECT
    city, date, measure, window_days, count(*) OVER days AS calendar_days, count(x) OVER days AS value_count,
    round((sum(x) OVER days)::DECIMAL(38, 9), 2)::DOUBLE AS total,
    round((avg(x) OVER days)::DECIMAL(38, 9), 2)::DOUBLE AS mean,
    min(x) OVER days AS minimum, max(x) OVER days AS maximum,
    round((stddev_samp(x) OVER days)::DECIMAL(38, 9), 2)::DOUBLE AS deviation
FROM readings
WINDOW days AS (PARTITION BY city, measure ORDER BY date ROWS window_days - 1 PRECEDING)
