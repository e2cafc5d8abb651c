-- uses: forecast_observation_pairs
SELECT
    city, count(*) AS pairs, count(DISTINCT date) AS days,
    round(avg(temp_error_c)::DECIMAL(38, 9), 2)::DOUBLE AS temp_bias_c,
    round(avg(abs(temp_error_c))::DECIMAL(38, 9), 2)::DOUBLE AS temp_mae_c,
    rank() OVER (ORDER BY temp_mae_c) AS accuracy_rank
FROM forecast_observation_pairs
WHERE temp_error_c IS NOT NULL
GROUP BY city
