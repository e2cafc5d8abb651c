-- uses: check_temperature_order, check_rainfall, check_cities_summarized, dry_spell_length
SELECT city, test, count(*) AS failures
FROM (
    SELECT city, 'temperature_order' AS test FROM check_temperature_order
    UNION ALL SELECT city, 'rainfall' FROM check_rainfall
    UNION ALL SELECT city, 'dry_spell' FROM dry_spell_length WHERE is_wet_day != (dry_spell_length_days = 0)
    UNION ALL SELECT city, 'city_coverage' FROM check_cities_summarized
)
GROUP BY ALL
