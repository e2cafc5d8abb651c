-- uses: calendar_gap_fill
SELECT
    strftime(date, '%Y-%m') AS month, count(*) AS row_count, count(DISTINCT city) AS city_count,
    count(*) FILTER (is_missing_day) AS missing_days, count(*) FILTER (is_forecast) AS forecast_days,
    min(date) AS first_date, max(date) AS last_date
FROM calendar_gap_fill
GROUP BY ALL
