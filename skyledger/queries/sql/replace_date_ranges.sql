-- uses: finite_raw_rows, conform_and_append_batches
WITH candidates AS (
    SELECT *, 0 AS turn FROM finite_raw_rows
    UNION ALL
    SELECT *, dense_rank() OVER (ORDER BY loaded_at, load_run_id) FROM conform_and_append_batches
)
SELECT days.* EXCLUDE (turn)
FROM candidates AS days
ANTI JOIN (SELECT city, turn, min(date) AS low, max(date) AS high FROM candidates GROUP BY ALL) AS later
    ON later.city = days.city AND later.turn > days.turn AND days.date BETWEEN low AND high
