-- uses: finite_versions
SELECT
    city, count(DISTINCT weather_key) AS day_keys, count(*) AS versions,
    count(*) FILTER (was_forecast AND is_forecast) AS forecast_revisions,
    count(*) FILTER (was_forecast AND NOT is_forecast) AS confirmations,
    count(*) FILTER (NOT was_forecast AND NOT is_forecast) AS corrections,
    count(*) FILTER (was_forecast AND is_forecast AND flipped) AS wet_flips,
    avg(jump) FILTER (was_forecast AND is_forecast) AS mean_forecast_jump_c,
    max(jump) FILTER (NOT was_forecast AND NOT is_forecast) AS max_correction_c
FROM (
    SELECT
        *, lag(is_forecast) OVER steps AS was_forecast, abs(temp_mean_c - lag(temp_mean_c) OVER steps) AS jump,
        (precipitation_mm >= 1) != (lag(precipitation_mm) OVER steps >= 1) AS flipped
    FROM finite_versions
    WINDOW steps AS (PARTITION BY weather_key ORDER BY valid_from)
)
GROUP BY city
