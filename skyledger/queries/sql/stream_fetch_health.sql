SELECT
    run_id, to_timestamp(floor(epoch(fetched_at) / 300) * 300) AS window_start, count(*) AS calls,
    count(*) FILTER (status = 200) AS ok, count(*) FILTER (status = 429) AS throttled,
    calls - count(status) AS timeouts, calls - ok - throttled - timeouts AS other_errors,
    count(*) FILTER (attempt > 1) AS retries, (calls - ok) / calls AS failure_rate
FROM (SELECT DISTINCT * FROM api_responses)
GROUP BY run_id, window_start
