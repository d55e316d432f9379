WITH cpu AS (
    SELECT DISTINCT container_id, ts, reading
    FROM metric_samples
    WHERE metric = 'container_cpu_usage_seconds_total' AND isfinite(reading)
),
memory_use AS (
    SELECT DISTINCT container_id, ts, reading
    FROM metric_samples
    WHERE metric = 'container_memory_rss' AND isfinite(reading)
)
SELECT container_id, date_trunc('hour', ts) AS hour_start,
       coalesce(sum(CASE WHEN reading < previous THEN reading ELSE reading - previous END), 0)
           AS cpu_seconds,
       count(*) FILTER (reading < previous) AS restarts,
       avg(resident) / 1e6 AS mean_memory_mb,
       max(resident) / 1e6 AS peak_memory_mb
FROM (
    SELECT *, lag(reading) OVER (PARTITION BY container_id ORDER BY ts) AS previous FROM cpu
    UNION ALL BY NAME
    SELECT container_id, ts, reading AS resident FROM memory_use
)
GROUP BY 1, 2
