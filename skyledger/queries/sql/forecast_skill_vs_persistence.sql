-- uses: forecast_observation_pairs, finite_versions
SELECT
    lead_days, count(*) AS pairs, avg(abs(temp_error_c)) AS forecast_mae_c,
    avg(abs(temp_mean_c - observed_temp_c)) AS persistence_mae_c,
    1 - forecast_mae_c / nullif(persistence_mae_c, 0) AS skill
FROM (
    SELECT DISTINCT ON (said.weather_key, issued_at) lead_days, temp_error_c, observed_temp_c, temp_mean_c
    FROM forecast_observation_pairs AS said
    JOIN finite_versions AS known ON known.city = said.city AND known.date < said.date AND valid_from <= issued_at
    WHERE temp_error_c IS NOT NULL AND NOT is_forecast AND temp_mean_c IS NOT NULL
    ORDER BY known.date DESC, valid_from DESC, known.weather_key DESC
)
GROUP BY lead_days
