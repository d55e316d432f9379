SELECT country, if(tier IS NULL, NULL, '********') AS tier,
       CAST(strftime(updated_at, '%Y%m%d') AS INTEGER) AS date_id,
       CASE WHEN _synced_at < TIMESTAMP '2024-02-01' THEN 1
            WHEN _synced_at < TIMESTAMP '2024-03-01' THEN 2
            ELSE 3 END AS _run_id,
       count(*) AS profiles,
       CAST(coalesce(sum(seats), 0) AS BIGINT) AS seats,
       CAST(coalesce(sum(credit), 0) AS DECIMAL(22, 2)) AS credit
FROM (
    SELECT * FROM replica_profiles
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _version DESC, _synced_at DESC) = 1
)
WHERE _is_deleted = 0
GROUP BY 1, 2, 3, 4
