-- uses: loadable_response_records
WITH candidates AS (
    SELECT
        * EXCLUDE (response_id, fetched_at, deciding, run_id), run_id AS load_run_id, fetched_at AS loaded_at,
        dense_rank() OVER (ORDER BY fetched_at, response_id) AS turn
    FROM loadable_response_records
)
SELECT days.* EXCLUDE (turn)
FROM candidates AS days
ANTI JOIN (SELECT city, turn, min(date) AS low, max(date) AS high FROM candidates GROUP BY ALL) AS later
    ON later.city = days.city AND later.turn > days.turn AND days.date BETWEEN low AND high
