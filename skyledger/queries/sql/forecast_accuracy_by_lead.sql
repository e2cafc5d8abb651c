-- uses: forecast_observation_pairs
SELECT
    lead_days, count(*) AS pairs,
    count(temp_error_c) AS temp_pairs, avg(temp_error_c) AS temp_bias_c,
    avg(abs(temp_error_c)) AS temp_mae_c, sqrt(avg(temp_error_c ** 2)) AS temp_rmse_c,
    count(precip_error_mm) AS precip_pairs, avg(precip_error_mm) AS precip_bias_mm,
    avg(abs(precip_error_mm)) AS precip_mae_mm, sqrt(avg(precip_error_mm ** 2)) AS precip_rmse_mm
FROM forecast_observation_pairs
GROUP BY ALL
