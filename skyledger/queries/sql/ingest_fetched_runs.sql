-- uses: dedup_latest_rows, loadable_response_records
WITH candidates AS (
    SELECT *, 0 AS turn FROM dedup_latest_rows
    UNION ALL
    SELECT
        records.* EXCLUDE (response_id, fetched_at, deciding, run_id), run_id, started_at,
        dense_rank() OVER (ORDER BY started_at, run_id)
    FROM loadable_response_records AS records JOIN load_runs USING (run_id)
    WHERE deciding AND stage = 'fetched'
)
SELECT days.* EXCLUDE (turn)
FROM candidates AS days
ANTI JOIN (SELECT city, turn, min(date) AS low, max(date) AS high FROM candidates GROUP BY ALL) AS later
    ON later.city = days.city AND later.turn > days.turn AND days.date BETWEEN low AND high
