-- uses: service_requests, check_responses, flatten_responses
SELECT *, verdict = 'ok' AND days_received = days_requested AS complete
FROM (
    SELECT
        run_id, city, ifnull(verdict, 'no_response') AS verdict, past_days::BIGINT + forecast_days AS days_requested,
        count(date) AS days_received, count(*) FILTER (is_forecast) AS forecast_days_received
    FROM service_requests
    LEFT JOIN check_responses USING (run_id, city)
    LEFT JOIN flatten_responses USING (run_id, city)
    GROUP BY ALL
)
