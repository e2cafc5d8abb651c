-- uses: calendar_gap_fill
SELECT
    *,
    CASE WHEN is_wet_day IS NOT NULL
        THEN count(*) FILTER (NOT is_wet_day) OVER (PARTITION BY city, wet_day_group ORDER BY date)
    END AS dry_spell_length_days
FROM (
    SELECT city, date, is_wet_day, count(*) FILTER (is_wet_day) OVER (PARTITION BY city ORDER BY date) AS wet_day_group
    FROM calendar_gap_fill
)
