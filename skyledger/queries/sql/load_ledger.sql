-- uses: run_outcomes, row_lifetimes
SELECT
    * EXCLUDE (turn),
    (SELECT count(*) FROM row_lifetimes WHERE goes = turn AND city = entries.city) AS deleted_rows,
    (SELECT count(*) FROM row_lifetimes WHERE comes = turn AND city = entries.city) AS inserted_rows
FROM (
    SELECT run_id, city, outcome, turn, min(date) AS first_date, max(date) AS last_date, count(city) AS batch_rows
    FROM run_outcomes LEFT JOIN weather_batches USING (run_id)
    GROUP BY ALL
) AS entries
