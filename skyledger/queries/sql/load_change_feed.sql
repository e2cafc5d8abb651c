-- uses: dedup_latest_rows, load_batches_atomically
SELECT
    city, date,
    CASE WHEN was.city IS NULL THEN 'insert' WHEN now.city IS NULL THEN 'delete' ELSE 'update' END AS change,
    was.temp_mean_c AS old_temp_mean_c, now.temp_mean_c AS new_temp_mean_c,
    was.precipitation_mm AS old_precipitation_mm, now.precipitation_mm AS new_precipitation_mm,
    was.is_forecast AS old_is_forecast, now.is_forecast AS new_is_forecast
FROM (SELECT *, row(*COLUMNS('_(c|mm|hours|kmh|code|forecast)$')) AS readings FROM dedup_latest_rows) AS was
FULL JOIN (SELECT *, row(*COLUMNS('_(c|mm|hours|kmh|code|forecast)$')) AS readings FROM load_batches_atomically) AS now
    USING (city, date)
WHERE was.readings IS DISTINCT FROM now.readings
