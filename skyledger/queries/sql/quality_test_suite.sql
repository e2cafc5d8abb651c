-- uses: stage_daily, daily_metrics, city_figures, failing_cities
WITH tested AS (
    SELECT 'raw' AS relation, MAP {'city': city, 'date': date::TEXT, 'is_forecast': is_forecast::TEXT} AS cells
    FROM weather_daily
    UNION ALL
    SELECT 'staging', MAP {'weather_key': weather_key, 'city': city, 'date': date::TEXT} FROM stage_daily
    UNION ALL
    SELECT 'metrics', MAP {
        'weather_key': weather_key, 'city': city, 'date': date::TEXT,
        'is_forecast': is_forecast::TEXT, 'is_missing_day': is_missing_day::TEXT
    } FROM daily_metrics
    UNION ALL
    SELECT 'summary', MAP {'city': city, 'last_observed_date': last_observed_date::TEXT} FROM city_figures
    UNION ALL
    SELECT 'codes', MAP {'weather_code': weather_code::TEXT} FROM weather_codes
), counted AS (
    SELECT relation, cell.key AS name, cell.value AS content, count(*) AS copies
    FROM (SELECT relation, unnest(map_entries(cells)) AS cell FROM tested)
    GROUP BY ALL
), results AS (
    SELECT relation, 'not_null_' || name AS test, sum(copies) FILTER (content IS NULL) AS found FROM counted
    GROUP BY ALL
    UNION ALL
    SELECT relation, 'unique_' || name, count(content) FILTER (copies > 1) FROM counted
    WHERE name LIKE 'weather%' OR (relation = 'summary' AND name = 'city')
    GROUP BY ALL
    UNION ALL
    SELECT relation, test, sum(failures)
    FROM (
        VALUES ('staging', 'temperature_order'), ('metrics', 'rainfall'), ('metrics', 'dry_spell'),
            ('summary', 'city_coverage')
    ) AS rules (relation, test)
    LEFT JOIN failing_cities USING (test)
    GROUP BY ALL
)
SELECT relation, test, ifnull(found, 0)::BIGINT AS failures, failures = 0 AS passed FROM results
