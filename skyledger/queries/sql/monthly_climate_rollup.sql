-- uses: observed_metrics
SELECT
    CASE grouping(city, year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'city' ELSE 'all' END AS level,
    city, year, month, count(*) AS observed_days, count(*) FILTER (is_wet_day) AS wet_days,
    avg(temp_mean_c) AS avg_temp_c, max(temp_max_c) AS max_temp_c, min(temp_min_c) AS min_temp_c,
    sum(precipitation_mm) AS total_precip_mm, max(dry_spell_length_days) AS longest_dry_spell_days
FROM (SELECT *, year(date)::INTEGER AS year, month(date)::INTEGER AS month FROM observed_metrics)
GROUP BY ROLLUP (city, year, month)
