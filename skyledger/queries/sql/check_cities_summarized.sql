-- uses: stage_daily
SELECT city, min(date) AS first_date, max(date) AS last_date, count(*) AS forecast_days
FROM stage_daily
GROUP BY city
HAVING bool_and(is_forecast)
