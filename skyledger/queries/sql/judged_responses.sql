-- uses: response_documents, response_variables
SELECT
    *, json_extract_string(document, '$.daily.time[*]') AS days,
    CASE
        WHEN status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN json_type(document, '$.daily.time') IS DISTINCT FROM 'ARRAY' THEN 'malformed'
        WHEN response_id IN (
            SELECT response_id FROM response_variables
            WHERE actual_length IS DISTINCT FROM expected_length
                OR NOT list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'], json_type(elements, '$[*]'))
        ) THEN 'bad_variable'
        WHEN len([d FOR d IN days IF length(d) = 10 AND try_cast(d AS DATE)::TEXT = d]) < len(days) THEN 'bad_date'
        WHEN list_unique(days) < len(days) THEN 'repeated_date'
        ELSE 'ok'
    END AS verdict,
    row_number() OVER (PARTITION BY run_id, city ORDER BY attempt DESC, response_id DESC) = 1 AS deciding
FROM response_documents
