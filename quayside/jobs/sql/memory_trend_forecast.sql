WITH memory_use AS (
    SELECT DISTINCT container_id, ts, reading
    FROM metric_samples
    WHERE metric = 'container_memory_rss' AND isfinite(reading)
),
points AS (
    SELECT container_id, reading / 1e6 AS megabytes,
           (epoch_us(ts) - epoch_us(max(ts) OVER (PARTITION BY container_id))) / 3.6e9 AS hours
    FROM memory_use
)
SELECT container_id, count(*) AS samples, regr_slope(megabytes, hours) AS mb_per_hour,
       regr_intercept(megabytes, hours) + mb_per_hour AS forecast_mb
FROM points
GROUP BY container_id
HAVING count(*) > 1
