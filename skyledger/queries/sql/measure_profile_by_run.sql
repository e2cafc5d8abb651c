SELECT
    load_run_id, measure, count(*) AS row_count, count(*) FILTER (x IS NULL) AS null_count,
    count(*) FILTER (NOT isfinite(x)) AS non_finite_count, min(x) FILTER (isfinite(x)) AS minimum,
    max(x) FILTER (isfinite(x)) AS maximum, avg(x) FILTER (isfinite(x)) AS mean
FROM weather_daily UNPIVOT INCLUDE NULLS (
    x FOR measure IN (
        temp_max_c, temp_min_c, temp_mean_c, precipitation_mm, rain_mm, precipitation_hours, wind_speed_max_kmh
    )
)
GROUP BY ALL
