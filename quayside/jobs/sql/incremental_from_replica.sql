WITH arrivals AS (
    SELECT *,
           CASE WHEN _synced_at < TIMESTAMP '2024-01-15' THEN 1
                WHEN _synced_at < TIMESTAMP '2024-02-01' THEN 2
                WHEN _synced_at < TIMESTAMP '2024-03-01' THEN 3
                ELSE 4 END AS first_run
    FROM replica_profiles
),
winners AS (
    SELECT run_no, id, _version, _is_deleted = 0 AS live
    FROM (SELECT DISTINCT first_run AS run_no, id FROM arrivals) JOIN arrivals USING (id)
    WHERE first_run <= run_no
    QUALIFY row_number() OVER (PARTITION BY run_no, id ORDER BY _version DESC, _synced_at DESC) = 1
)
SELECT run_no, id,
       CASE WHEN live > lag(live, 1, false) OVER runs THEN 'insert'
            WHEN live < lag(live, 1, false) OVER runs THEN 'delete'
            WHEN live AND _version > lag(_version) OVER runs THEN 'update'
            ELSE 'none' END AS effect,
       _version
FROM winners
WINDOW runs AS (PARTITION BY id ORDER BY run_no)
