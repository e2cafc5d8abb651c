-- uses: calendar_gap_fill
SELECT
    city, min(date) AS gap_start, max(date) AS gap_end, count(*) AS days,
    count(*) FILTER (date >= DATE '2026-07-01' - 92) AS refetchable_days
FROM (
    SELECT city, date, date - (row_number() OVER (PARTITION BY city ORDER BY date))::INTEGER AS gap
    FROM calendar_gap_fill
    WHERE is_missing_day
)
GROUP BY city, gap
