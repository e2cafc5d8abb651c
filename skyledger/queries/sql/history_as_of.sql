SELECT DISTINCT ON (weather_key) *
FROM weather_history
WHERE valid_from <= TIMESTAMPTZ '2026-06-24 12:00:00+00'
    AND (valid_to <= TIMESTAMPTZ '2026-06-24 12:00:00+00') IS NOT TRUE
ORDER BY valid_from DESC
