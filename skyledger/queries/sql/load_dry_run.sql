WITH batch_days AS (
    SELECT run_id, city, date, count(*) AS copies, count(*) FILTER (is_forecast) AS forecasts
    FROM weather_batches
    GROUP BY ALL
), ranges AS (
    SELECT
        run_id, city, min(date) AS first_date, max(date) AS last_date, sum(copies)::BIGINT AS batch_rows,
        sum(forecasts)::BIGINT AS forecast_rows, count(*) FILTER (copies > 1) AS repeated_in_batch
    FROM batch_days
    GROUP BY ALL
)
SELECT
    run_id, city, first_date, last_date, batch_rows, forecast_rows,
    ifnull(sum(copies) FILTER (date BETWEEN first_date AND last_date), 0)::BIGINT AS stored_rows, repeated_in_batch,
    count(*) FILTER (copies > 1 AND date NOT BETWEEN first_date AND last_date) AS repeated_outside
FROM ranges LEFT JOIN (SELECT city, date, count(*) AS copies FROM weather_daily GROUP BY ALL) USING (city)
GROUP BY ALL
