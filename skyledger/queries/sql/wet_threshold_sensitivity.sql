-- uses: stage_daily
WITH days AS (
    SELECT city, date, is_forecast, precipitation_mm, unnest([0.1, 1.0, 2.5, 10.0]) AS threshold_mm FROM stage_daily
), judged AS (
    SELECT
        city, threshold_mm, CASE WHEN NOT is_forecast THEN precipitation_mm >= threshold_mm::DOUBLE END AS wet,
        max(date) FILTER (wet) OVER (PARTITION BY city, threshold_mm ORDER BY date) AS last_wet
    FROM days
), counted AS (
    SELECT *, count(*) FILTER (NOT wet) OVER (PARTITION BY city, threshold_mm, last_wet) AS spell FROM judged
)
SELECT
    city, threshold_mm, count(wet) AS known_days, count(*) FILTER (wet) AS wet_days,
    count(DISTINCT [last_wet]) FILTER (NOT wet) AS dry_spells, max(spell) AS longest_dry_spell_days
FROM counted
GROUP BY ALL
