-- uses: judged_responses, valid_cities
SELECT * EXCLUDE (today), date >= today AS is_forecast
FROM (
    SELECT
        response_id, fetched_at, deciding, run_id, city, latitude, longitude, document ->> 'timezone' AS timezone,
        try_cast(unnest(days) AS DATE) AS date,
        unnest(document ->> '$.daily.temperature_2m_max[*]')::DOUBLE AS temp_max_c,
        unnest(document ->> '$.daily.temperature_2m_min[*]')::DOUBLE AS temp_min_c,
        unnest(document ->> '$.daily.temperature_2m_mean[*]')::DOUBLE AS temp_mean_c,
        unnest(document ->> '$.daily.precipitation_sum[*]')::DOUBLE AS precipitation_mm,
        unnest(document ->> '$.daily.rain_sum[*]')::DOUBLE AS rain_mm,
        unnest(document ->> '$.daily.precipitation_hours[*]')::DOUBLE AS precipitation_hours,
        unnest(document ->> '$.daily.wind_speed_10m_max[*]')::DOUBLE AS wind_speed_max_kmh,
        round(unnest(document ->> '$.daily.weather_code[*]')::DOUBLE)::BIGINT AS weather_code,
        make_timestamp(epoch_us(fetched_at) + 1000000 * CASE
            WHEN json_type(document, '$.utc_offset_seconds') LIKE '%BIGINT'
            THEN (document ->> 'utc_offset_seconds')::BIGINT ELSE 0
        END)::DATE AS today
    FROM judged_responses JOIN valid_cities USING (city)
    WHERE verdict = 'ok'
)
