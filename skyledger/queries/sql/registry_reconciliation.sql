-- uses: valid_cities, stage_daily
SELECT
    city,
    CASE
        WHEN last_date IS NULL THEN 'new'
        WHEN listed_latitude IS NULL THEN 'unlisted'
        WHEN listed_latitude != stored_latitude OR listed_longitude != stored_longitude THEN 'moved'
        ELSE 'same'
    END AS state,
    listed_latitude, listed_longitude, stored_latitude, stored_longitude, last_date
FROM (
    SELECT
        city, round(latitude::DECIMAL(15, 12), 6)::DECIMAL(9, 6) AS listed_latitude,
        round(longitude::DECIMAL(15, 12), 6)::DECIMAL(9, 6) AS listed_longitude
    FROM valid_cities
)
FULL JOIN (
    SELECT
        city, arg_max(latitude, date) AS stored_latitude, arg_max(longitude, date) AS stored_longitude,
        max(date) AS last_date
    FROM stage_daily
    GROUP BY city
) USING (city)
