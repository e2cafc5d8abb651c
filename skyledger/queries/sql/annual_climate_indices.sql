-- uses: stage_daily
WITH days AS (SELECT *, year(date)::INTEGER AS year FROM stage_daily WHERE NOT is_forecast),
thresholds AS (
    SELECT city, list_sort(list(precipitation_mm))[(95 * count(*) + 99) // 100] AS threshold
    FROM days WHERE is_wet_day GROUP BY city
),
spells AS (
    SELECT city, year, count(*) AS length
    FROM (SELECT *, date - row_number() OVER (PARTITION BY city ORDER BY date)::INTEGER AS spell FROM days WHERE is_wet_day)
    GROUP BY city, year, spell
),
totals AS (
    SELECT *, if(count(precipitation_mm) OVER five = 5, sum(precipitation_mm) OVER five, NULL) AS total
    FROM days WINDOW five AS (PARTITION BY city, year ORDER BY date RANGE INTERVAL 4 DAYS PRECEDING)
)
SELECT
    city, year, count(*) AS observed_days,
    count(*) FILTER (temp_min_c < 0) AS frost_days, count(*) FILTER (temp_min_c > 20) AS tropical_nights,
    count(*) FILTER (temp_max_c < 0) AS ice_days, count(*) FILTER (temp_max_c > 25) AS summer_days,
    count(*) FILTER (precipitation_mm >= 10) AS heavy_precip_days, ifnull(max(longest), 0) AS longest_wet_spell_days,
    round(max(total)::DECIMAL(38, 9), 2)::DOUBLE AS max_5day_precip_mm,
    round((avg(precipitation_mm) FILTER (is_wet_day))::DECIMAL(38, 9), 2)::DOUBLE AS wet_day_intensity_mm,
    round(sum(if(precipitation_mm > threshold, precipitation_mm, 0))::DECIMAL(38, 9), 2)::DOUBLE AS very_wet_precip_mm
FROM totals
LEFT JOIN thresholds USING (city)
LEFT JOIN (SELECT city, year, max(length) AS longest FROM spells GROUP BY ALL) USING (city, year)
GROUP BY city, year
