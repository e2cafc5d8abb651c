WITH numbers AS (
    SELECT
        entry_id, city,
        CASE WHEN regexp_full_match(trim(COLUMNS('itude$'), ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(COLUMNS('itude$') AS DOUBLE) END
    FROM city_registry
)
SELECT entry_id, 'no_name' AS problem, city FROM numbers WHERE ifnull(city, '') = ''
UNION ALL
SELECT entry_id, 'duplicate_name', city FROM numbers WHERE city != '' QUALIFY count(*) OVER (PARTITION BY city) > 1
UNION ALL
SELECT entry_id, 'bad_latitude', city FROM numbers WHERE (abs(latitude) <= 90) IS NOT TRUE
UNION ALL
SELECT entry_id, 'bad_longitude', city FROM numbers WHERE (abs(longitude) <= 180) IS NOT TRUE
UNION ALL
SELECT NULL, 'too_few_cities', NULL FROM numbers HAVING count(*) < 2
