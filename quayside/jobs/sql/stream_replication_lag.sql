SELECT source_table, date_trunc('hour', commit_ts) AS hour_start,
       count(*) AS changes,
       count(*) FILTER (op = 'D') AS deletes,
       count(*) FILTER (lag_seconds > 60) AS slow_changes,
       avg(lag_seconds) AS mean_lag_seconds,
       max(lag_seconds) AS max_lag_seconds
FROM (
    SELECT DISTINCT *, (epoch_us(received_at) - epoch_us(commit_ts)) / 1e6 AS lag_seconds
    FROM change_feed
)
GROUP BY 1, 2
