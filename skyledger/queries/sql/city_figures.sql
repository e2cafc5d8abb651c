-- uses: daily_metrics, observed_metrics
-- The city summary without its build time.
WITH aged AS (
    SELECT *, max(date) OVER (PARTITION BY city) - date AS age FROM observed_metrics
), past AS (
    SELECT
        city, min(date) AS first_observed_date, max(date) AS last_observed_date, count(*) AS observed_days_total,
        count(*) FILTER (age < 30) AS observed_days_30d,
        round((avg(temp_mean_c) FILTER (age < 30))::DECIMAL(38, 9), 2)::DOUBLE AS avg_temp_30d_c,
        max(temp_max_c) FILTER (age < 30) AS max_temp_30d_c,
        min(temp_min_c) FILTER (age < 30) AS min_temp_30d_c,
        round((sum(precipitation_mm) FILTER (age < 30))::DECIMAL(38, 9), 2)::DOUBLE AS total_precip_30d_mm,
        count(*) FILTER (age < 30 AND is_wet_day) AS wet_days_30d,
        arg_max_null(temp_mean_ma_7d_c, date) AS latest_temp_ma_7d_c,
        arg_max_null(temp_anomaly_c, date) AS latest_temp_anomaly_c,
        arg_max_null(dry_spell_length_days, date) AS current_dry_spell_days,
        max(dry_spell_length_days) AS longest_dry_spell_days
    FROM aged
    GROUP BY city
)
SELECT *
FROM past, LATERAL (
    SELECT
        nullif(count(*), 0) AS forecast_days,
        round(avg(temp_mean_c)::DECIMAL(38, 9), 2)::DOUBLE AS forecast_avg_temp_c,
        max(temp_max_c) AS forecast_max_temp_c,
        round(sum(precipitation_mm)::DECIMAL(38, 9), 2)::DOUBLE AS forecast_total_precip_mm,
        max(dry_spell_length_days) AS forecast_max_dry_spell_days
    FROM daily_metrics AS ahead
    WHERE ahead.city = past.city AND is_forecast
)
