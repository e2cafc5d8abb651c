-- uses: stage_daily
SELECT
    concat(city, '|', date) AS weather_key, city, date, days.latitude, days.longitude, days.timezone,
    is_forecast IS TRUE AS is_forecast, staged.weather_key IS NULL AS is_missing_day,
    staged.* EXCLUDE (weather_key, city, date, latitude, longitude, timezone, is_forecast, loaded_at)
FROM (
    SELECT
        city, max(COLUMNS(['latitude', 'longitude', 'timezone'])),
        unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM stage_daily
    GROUP BY city
) AS days
LEFT JOIN stage_daily AS staged USING (city, date)
