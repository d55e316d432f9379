WITH visits AS (
    SELECT id, coalesce(CAST(strftime(ts, '%Y%m') AS INTEGER), 0) AS month_id, ts, status, amount
    FROM src_visits
),
batch AS (FROM visits WHERE status = 'done' AND (ts IS NULL OR ts >= TIMESTAMP '2024-01-15'))
SELECT *, 1 AS _run_id FROM visits WHERE month_id NOT IN (SELECT month_id FROM batch)
UNION ALL
SELECT *, 2 FROM batch
