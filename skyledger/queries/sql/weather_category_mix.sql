-- uses: stage_daily
SELECT
    city, category AS weather_category, count(*) AS days, days / sum(days) OVER (PARTITION BY city) AS share,
    (category = first_value(category IGNORE NULLS) OVER (PARTITION BY city ORDER BY days DESC, category)) IS TRUE
        AS is_most_common
FROM stage_daily LEFT JOIN weather_codes USING (weather_code)
WHERE NOT is_forecast
GROUP BY city, category
