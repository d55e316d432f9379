WITH runs AS (
    SELECT unnest([1, 2, 3]) AS run_no, TIMESTAMP '2023-12-15' + to_months(run_no) AS taken_at
),
seen AS (
    SELECT * FROM runs JOIN replica_profiles ON _synced_at < taken_at
    QUALIFY row_number() OVER (PARTITION BY run_no, id ORDER BY _version DESC, _synced_at DESC) = 1
        AND _is_deleted = 0
),
streaks AS (
    SELECT *, run_no - row_number() OVER (PARTITION BY id, country, tier ORDER BY run_no) AS streak
    FROM seen
)
SELECT id, min(taken_at) AS valid_from,
       if(max(run_no) < 3, max(taken_at) + INTERVAL 1 MONTH, NULL) AS valid_to, country, tier
FROM streaks
GROUP BY id, country, tier, streak
