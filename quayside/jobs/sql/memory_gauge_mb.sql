SELECT DISTINCT container_id, ts, container_name, reading / 1e6 AS memory_mb
FROM metric_samples
WHERE metric = 'container_memory_rss' AND isfinite(reading)
