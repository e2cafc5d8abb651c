-- uses: calendar_gap_fill
WITH spells AS (
    SELECT
        dry.city, min(dry.date) AS start_date, max(dry.date) AS end_date, count(*) AS dry_days,
        count(*) FILTER (dry.is_forecast) AS forecast_dry_days, wet.date AS ended_on
    FROM (FROM calendar_gap_fill WHERE NOT is_wet_day) AS dry
    ASOF LEFT JOIN (FROM calendar_gap_fill WHERE is_wet_day) AS wet ON wet.city = dry.city AND dry.date < wet.date
    GROUP BY dry.city, wet.date
)
SELECT
    * EXCLUDE (ended_on),
    (
        SELECT count(*) FROM calendar_gap_fill AS days
        WHERE days.city = spells.city AND date BETWEEN start_date AND end_date AND is_wet_day IS NULL
    ) AS unknown_days,
    ended_on
FROM spells
