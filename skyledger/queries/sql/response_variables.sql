-- uses: response_documents
SELECT
    response_id, variable, run_id, city, json_array_length(document, '$.daily.time')::INTEGER AS expected_length,
    CASE WHEN json_type(document, '$.daily.' || variable) = 'ARRAY'
        THEN json_extract(document, '$.daily.' || variable) END AS elements,
    json_array_length(elements)::INTEGER AS actual_length
FROM (
    SELECT *, unnest([
        'temperature_2m_max', 'temperature_2m_min', 'temperature_2m_mean', 'precipitation_sum', 'rain_sum',
        'precipitation_hours', 'wind_speed_10m_max', 'weather_code'
    ]) AS variable
    FROM response_documents
    WHERE json_type(document, '$.daily.time') = 'ARRAY'
)
