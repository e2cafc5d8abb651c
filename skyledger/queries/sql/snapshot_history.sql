-- uses: stage_daily
WITH held AS (
    SELECT *, [temp_max_c, temp_min_c, temp_mean_c, precipitation_mm, is_forecast::DOUBLE] AS state FROM weather_history
), staged AS (
    SELECT *, [temp_max_c, temp_min_c, temp_mean_c, precipitation_mm, is_forecast::DOUBLE] AS state FROM stage_daily
)
SELECT held.* EXCLUDE (state) REPLACE (
    CASE WHEN valid_to IS NULL AND staged.state IS NOT NULL AND staged.state IS DISTINCT FROM held.state
        THEN TIMESTAMPTZ '2026-06-30 18:00:00+00' ELSE valid_to END AS valid_to
)
FROM held LEFT JOIN staged USING (weather_key)
UNION ALL
SELECT
    weather_key, city, date, temp_max_c, temp_min_c, temp_mean_c, precipitation_mm, is_forecast, loaded_at,
    TIMESTAMPTZ '2026-06-30 18:00:00+00', NULL
FROM staged
WHERE NOT EXISTS (
    FROM held
    WHERE held.weather_key = staged.weather_key AND valid_to IS NULL AND held.state IS NOT DISTINCT FROM staged.state
)
