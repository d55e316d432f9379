WITH cpu AS (
    SELECT DISTINCT container_id, ts, reading
    FROM metric_samples
    WHERE metric = 'container_cpu_usage_seconds_total' AND isfinite(reading)
)
SELECT container_id, minute_start, count(*) AS samples,
       sum(CASE WHEN reading < previous THEN reading ELSE reading - previous END)
           / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6) AS cpu_rate
FROM (
    SELECT *, date_trunc('minute', ts) AS minute_start,
           lag(reading) OVER (PARTITION BY container_id, minute_start ORDER BY ts) AS previous
    FROM cpu
)
GROUP BY 1, 2
