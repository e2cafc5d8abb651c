-- uses: calendar_gap_fill
SELECT
    city, date,
    CASE WHEN count(*) OVER week = 7
        THEN round((sum(precipitation_mm) OVER week)::DECIMAL(38, 9), 2)::DOUBLE END AS precip_rolling_7d_mm,
    CASE WHEN count(*) OVER month = 30
        THEN round((sum(precipitation_mm) OVER month)::DECIMAL(38, 9), 2)::DOUBLE END AS precip_rolling_30d_mm,
    CASE WHEN count(*) OVER month = 30 THEN count(*) FILTER (is_wet_day) OVER month END AS wet_days_30d
FROM calendar_gap_fill
WINDOW
    week AS (PARTITION BY city ORDER BY date ROWS 6 PRECEDING),
    month AS (PARTITION BY city ORDER BY date ROWS 29 PRECEDING)
