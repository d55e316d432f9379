SELECT country, tier, count(*) AS profiles,
       CAST(coalesce(sum(seats), 0) AS BIGINT) AS seats,
       CAST(coalesce(sum(credit), 0) AS DECIMAL(22, 2)) AS credit
FROM (
    SELECT * FROM replica_profiles
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _version DESC, _synced_at DESC) = 1
)
WHERE _is_deleted = 0
GROUP BY 1, 2
