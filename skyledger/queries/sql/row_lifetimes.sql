-- uses: dedup_latest_rows, conform_and_append_batches, run_outcomes
-- Every row that the gated load ever holds, with the turns in which it comes and goes.
WITH candidates AS (
    SELECT *, 0 AS comes FROM dedup_latest_rows
    UNION ALL
    SELECT records.*, turn
    FROM conform_and_append_batches AS records JOIN run_outcomes ON run_id = load_run_id AND outcome = 'committed'
)
SELECT days.*, min(later.comes) AS goes
FROM candidates AS days
LEFT JOIN (SELECT city, comes, min(date) AS low, max(date) AS high FROM candidates GROUP BY ALL) AS later
    ON later.city = days.city AND later.comes > days.comes AND days.date BETWEEN low AND high
GROUP BY ALL
