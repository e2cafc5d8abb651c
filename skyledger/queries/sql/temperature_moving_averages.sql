-- uses: calendar_gap_fill
SELECT
    city, date, count(temp_mean_c) OVER week AS values_7d, count(temp_mean_c) OVER month AS values_30d,
    CASE WHEN count(*) OVER week = 7
        THEN round((avg(temp_mean_c) OVER week)::DECIMAL(38, 9), 2)::DOUBLE END AS temp_mean_ma_7d_c,
    CASE WHEN count(*) OVER month = 30 AND values_30d >= 20
        THEN round((avg(temp_mean_c) OVER month)::DECIMAL(38, 9), 2)::DOUBLE END AS temp_mean_ma_30d_c
FROM calendar_gap_fill
WINDOW
    week AS (PARTITION BY city ORDER BY date ROWS 6 PRECEDING),
    month AS (PARTITION BY city ORDER BY date ROWS 29 PRECEDING)
