-- uses: stage_daily
SELECT
    city, min(date) AS first_date, max(date) AS last_date, last_date - first_date + 1 AS calendar_days,
    count(*) FILTER (NOT is_forecast) AS observed_days, count(*) FILTER (is_forecast) AS forecast_days,
    calendar_days - count(*) AS missing_days, max(date) FILTER (NOT is_forecast) AS last_observed_date,
    (newest - last_observed_date)::INTEGER AS days_behind,
    count(*) FILTER (is_forecast AND date < newest - 1) AS stale_forecast_days
FROM (SELECT *, max(date) FILTER (NOT is_forecast) OVER () AS newest FROM stage_daily)
GROUP BY city, newest
