WITH hours AS (
    SELECT source_table,
           unnest(range(TIMESTAMP '2024-03-01', TIMESTAMP '2024-03-29', INTERVAL 1 HOUR))
               AS hour_start
    FROM (SELECT DISTINCT source_table FROM change_feed)
),
counted AS (
    SELECT source_table, hour_start, hour(hour_start) AS hour_of_day, count(DISTINCT lsn) AS changes
    FROM hours
    LEFT JOIN (SELECT *, date_trunc('hour', commit_ts) AS hour_start FROM change_feed)
        USING (source_table, hour_start)
    GROUP BY 1, 2
),
learned AS (
    SELECT source_table, hour_of_day, avg(changes) AS expected,
           sqrt((21 * sum(changes * changes) - sum(changes) * sum(changes)) / 420) AS spread
    FROM counted
    WHERE hour_start < TIMESTAMP '2024-03-22'
    GROUP BY 1, 2
)
SELECT source_table, hour_start, changes, expected, spread,
       CASE WHEN changes > expected + 3 * greatest(spread, 1) THEN 'burst'
            WHEN changes < expected - 3 * greatest(spread, 1) THEN 'stall'
            ELSE 'normal' END AS verdict
FROM counted JOIN learned USING (source_table, hour_of_day)
WHERE hour_start >= TIMESTAMP '2024-03-22'
