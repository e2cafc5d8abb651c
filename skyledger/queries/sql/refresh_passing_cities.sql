-- uses: snapshot_history, failing_cities, stage_daily
WITH set_aside AS (SELECT weather_key FROM stage_daily SEMI JOIN failing_cities USING (city))
SELECT * FROM snapshot_history ANTI JOIN set_aside USING (weather_key)
UNION ALL
SELECT * FROM weather_history SEMI JOIN set_aside USING (weather_key)
