-- uses: finite_raw_rows
SELECT
    city, date, count(*) AS copies, count(DISTINCT load_run_id) AS run_count,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
    count(DISTINCT row(*COLUMNS('_(c|mm|hours|kmh|code|forecast)$'))) > 1 AS conflicting
FROM finite_raw_rows
GROUP BY city, date
HAVING copies >= 2
