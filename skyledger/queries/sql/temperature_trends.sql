-- uses: observed_metrics
WITH days AS (SELECT city, date, strftime(date, '%m-%d') AS day, temp_mean_c FROM observed_metrics WHERE temp_mean_c IS NOT NULL),
slopes AS (
    SELECT city, a.date AS low, b.date AS high, (b.temp_mean_c - a.temp_mean_c) / (year(b.date) - year(a.date)) AS slope
    FROM days AS a JOIN days AS b USING (city, day)
    WHERE a.date < b.date
)
SELECT
    city, min(low) AS first_date, max(high) AS last_date, count(*) AS pairs,
    count(*) FILTER (slope > 0) AS rising_pairs, count(*) FILTER (slope < 0) AS falling_pairs,
    round((10 * median(slope))::DECIMAL(38, 9), 2)::DOUBLE AS trend_c_per_decade
FROM slopes
GROUP BY city
