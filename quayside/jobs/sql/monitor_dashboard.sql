WITH cpu AS (
    SELECT DISTINCT container_id, ts, reading
    FROM metric_samples
    WHERE metric = 'container_cpu_usage_seconds_total' AND isfinite(reading)
      AND container_name IN ('warehouse', 'scheduler-db', 'scheduler', 'cli')
),
memory_use AS (
    SELECT DISTINCT container_id, ts, reading
    FROM metric_samples
    WHERE metric = 'container_memory_rss' AND isfinite(reading)
      AND container_name IN ('warehouse', 'scheduler-db', 'scheduler', 'cli')
),
grid AS (
    SELECT unnest(generate_series(
        TIMESTAMP '2024-03-28 23:00:00', TIMESTAMP '2024-03-29', INTERVAL 5 SECOND)) AS grid_ts
),
rates AS (
    SELECT container_id, grid_ts,
           sum(CASE WHEN reading < previous THEN reading ELSE reading - previous END)
               / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6) AS cpu_rate
    FROM (
        SELECT *, lag(reading) OVER (PARTITION BY container_id, grid_ts ORDER BY ts) AS previous
        FROM grid JOIN cpu ON ts BETWEEN grid_ts - INTERVAL 60 SECOND AND grid_ts
    )
    GROUP BY 1, 2
    HAVING count(*) > 1
),
gauges AS (
    SELECT container_id, grid_ts, arg_max(reading, ts) / 1e6 AS memory_mb
    FROM grid JOIN memory_use ON ts BETWEEN grid_ts - INTERVAL 300 SECOND AND grid_ts
    GROUP BY 1, 2
)
SELECT * FROM rates FULL JOIN gauges USING (container_id, grid_ts)
