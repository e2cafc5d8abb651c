-- uses: service_requests
WITH logged AS (
    SELECT DISTINCT ON (run_id, city, attempt) run_id, city, attempt AS tries, response_id, status, body
    FROM api_responses
    WHERE attempt BETWEEN 1 AND 4
    ORDER BY response_id
), tried AS (
    SELECT requests.*, ifnull(min(tries) FILTER (status = 200), 4) AS tries
    FROM service_requests AS requests LEFT JOIN logged USING (run_id, city)
    GROUP BY ALL
)
SELECT tried.*, response_id, status, body, (status = 200) IS TRUE AS succeeded
FROM tried LEFT JOIN logged USING (run_id, city, tries)
