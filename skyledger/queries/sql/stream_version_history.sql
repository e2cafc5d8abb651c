WITH finite AS (
    SELECT city, date, fetched_at, is_forecast, if(isfinite(COLUMNS('_(c|mm)$')), COLUMNS('_(c|mm)$'), NULL)
    FROM weather_batches
), filled AS (
    SELECT * REPLACE (ifnull(temp_mean_c, (temp_max_c + temp_min_c) / 2) AS temp_mean_c) FROM finite
), readings AS (
    SELECT DISTINCT ON (city, date, fetched_at)
        *, [temp_max_c, temp_min_c, temp_mean_c, precipitation_mm, is_forecast::DOUBLE] AS state
    FROM filled
    ORDER BY temp_max_c DESC, temp_min_c DESC, temp_mean_c DESC, precipitation_mm DESC, is_forecast DESC
), changes AS (
    FROM readings QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY city, date ORDER BY fetched_at)
)
SELECT
    concat(city, '|', date) AS weather_key, city, date, temp_max_c, temp_min_c, temp_mean_c, precipitation_mm,
    is_forecast, fetched_at AS valid_from,
    lead(fetched_at) OVER (PARTITION BY city, date ORDER BY fetched_at) AS valid_to
FROM changes
