SELECT
    weather_key, valid_from, valid_to,
    lead(valid_from) OVER (PARTITION BY weather_key ORDER BY valid_from) AS next_valid_from,
    CASE
        WHEN valid_to <= valid_from THEN 'empty_interval'
        WHEN next_valid_from IS NULL THEN if(valid_to IS NULL, NULL, 'last_closed')
        WHEN valid_to IS NULL THEN 'left_open'
        WHEN valid_to > next_valid_from THEN 'overlap'
        WHEN valid_to < next_valid_from THEN 'gap'
    END AS problem
FROM weather_history
QUALIFY problem IS NOT NULL
