SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM (
    SELECT container_id, lag(ts) OVER (PARTITION BY container_id ORDER BY ts) AS gap_start,
           ts AS gap_end
    FROM metric_samples
    WHERE isfinite(reading)
)
WHERE gap_seconds > 15
