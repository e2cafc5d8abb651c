-- uses: stage_daily
SELECT weather_key, city, date, temp_min_c, temp_max_c FROM stage_daily WHERE temp_min_c > temp_max_c
