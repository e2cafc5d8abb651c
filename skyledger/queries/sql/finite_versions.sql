SELECT * REPLACE (
    if(isfinite(temp_mean_c), temp_mean_c, NULL) AS temp_mean_c,
    if(isfinite(precipitation_mm), precipitation_mm, NULL) AS precipitation_mm
)
FROM weather_history
