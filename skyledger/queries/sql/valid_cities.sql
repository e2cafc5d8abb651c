-- uses: check_city_registry
SELECT
    entry_id, city, latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude, ifnull(timezone, 'auto') AS timezone
FROM city_registry ANTI JOIN check_city_registry USING (entry_id)
