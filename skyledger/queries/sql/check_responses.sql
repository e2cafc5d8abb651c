-- uses: judged_responses
SELECT run_id, city, response_id, status, verdict, if(verdict = 'http_error', left(body, 300), NULL) AS excerpt
FROM judged_responses
WHERE deciding
