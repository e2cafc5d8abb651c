-- uses: run_outcomes, row_lifetimes
SELECT
    * EXCLUDE (turn),
    (SELECT count(*) FROM row_lifetimes WHERE goes = turn) AS deleted_rows,
    (SELECT count(*) FROM row_lifetimes WHERE comes = turn) AS inserted_rows,
    (SELECT count(*) FROM row_lifetimes WHERE comes <= turn AND (goes IS NULL OR goes > turn)) AS table_rows
FROM run_outcomes
