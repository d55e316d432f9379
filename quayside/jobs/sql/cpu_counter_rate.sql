WITH cpu AS (
    SELECT DISTINCT container_id, ts, reading
    FROM metric_samples
    WHERE metric = 'container_cpu_usage_seconds_total' AND isfinite(reading)
),
windows AS (
    SELECT cpu.*, anchor.ts AS window_end,
           lag(cpu.reading) OVER (PARTITION BY cpu.container_id, anchor.ts ORDER BY cpu.ts)
               AS previous
    FROM cpu AS anchor
    JOIN cpu ON cpu.container_id = anchor.container_id
            AND cpu.ts BETWEEN anchor.ts - INTERVAL 60 SECOND AND anchor.ts
)
SELECT container_id, window_end AS ts, count(*) AS samples,
       sum(CASE WHEN reading < previous THEN reading ELSE reading - previous END)
           / ((epoch_us(window_end) - epoch_us(min(windows.ts))) / 1e6) AS cpu_rate
FROM windows
GROUP BY container_id, window_end
