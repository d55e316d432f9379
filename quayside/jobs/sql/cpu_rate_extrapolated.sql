WITH cpu AS (
    SELECT DISTINCT container_id, ts, reading
    FROM metric_samples
    WHERE metric = 'container_cpu_usage_seconds_total' AND isfinite(reading)
),
windows AS (
    SELECT *, lag(reading) OVER (PARTITION BY container_id, window_end ORDER BY ts) AS previous
    FROM (SELECT *, date_trunc('minute', ts) + to_minutes(unnest([0, 1])) AS window_end FROM cpu)
    WHERE ts <= window_end
),
measured AS (
    SELECT container_id, window_end, count(*) - 1 AS steps, arg_min(reading, ts) AS first_reading,
           sum(CASE WHEN reading < previous THEN reading ELSE reading - previous END) AS increase,
           epoch_us(max(ts)) - epoch_us(min(ts)) AS span,
           epoch_us(min(ts)) - epoch_us(window_end) + 60000000 AS head_gap,
           epoch_us(window_end) - epoch_us(max(ts)) AS tail_gap
    FROM windows
    GROUP BY 1, 2
    HAVING count(*) > 1
),
edges AS (
    SELECT *,
           if(head_gap * steps >= 1.1 * span, span / steps / 2, head_gap) AS head,
           if(tail_gap * steps >= 1.1 * span, span / steps / 2, tail_gap) AS tail,
           if(increase > 0 AND first_reading >= 0, first_reading * span / increase, NULL) AS to_zero
    FROM measured
)
SELECT container_id, window_end,
       increase * (span + least(head, to_zero) + tail) / span / 60 AS cpu_rate
FROM edges
