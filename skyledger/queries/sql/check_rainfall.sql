-- uses: calendar_gap_fill, rolling_precipitation
SELECT weather_key, city, date, precipitation_mm, precip_rolling_7d_mm, precip_rolling_30d_mm
FROM calendar_gap_fill JOIN rolling_precipitation USING (city, date)
WHERE least(precipitation_mm, precip_rolling_7d_mm, precip_rolling_30d_mm - precip_rolling_7d_mm) < 0
