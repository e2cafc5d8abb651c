-- uses: stage_daily
SELECT weather_code, count(*) AS days, count(DISTINCT city) AS cities, min(date) AS first_date, max(date) AS last_date
FROM stage_daily ANTI JOIN weather_codes USING (weather_code)
WHERE weather_code IS NOT NULL
GROUP BY ALL
