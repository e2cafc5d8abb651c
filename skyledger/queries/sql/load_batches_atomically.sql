-- uses: row_lifetimes
SELECT * EXCLUDE (comes, goes) FROM row_lifetimes WHERE goes IS NULL
