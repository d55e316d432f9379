WITH days AS (SELECT DATE '2024-01-01' + CAST(unnest(range(88)) AS INTEGER) AS state_date),
known AS (
    SELECT * FROM days JOIN replica_profiles ON _synced_at < state_date + INTERVAL 1 DAY
    QUALIFY row_number() OVER (PARTITION BY state_date, id ORDER BY _version DESC, _synced_at DESC) = 1
)
SELECT state_date, tier, count(*) AS profiles,
       CAST(coalesce(sum(seats), 0) AS BIGINT) AS seats,
       CAST(coalesce(sum(credit), 0) AS DECIMAL(22, 2)) AS credit
FROM known
WHERE _is_deleted = 0
GROUP BY 1, 2
