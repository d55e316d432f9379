WITH live AS (
    SELECT id, tier, seats FROM replica_profiles
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _version DESC, _synced_at DESC) = 1
        AND _is_deleted = 0
),
activity AS (
    SELECT country, tier, seats,
           (SELECT count(*) FROM src_places WHERE account_id = account.id) AS places,
           (SELECT count(*) FROM src_visits WHERE account_id = account.id) AS visits,
           (SELECT sum(amount) FROM src_visits
            WHERE account_id = account.id AND status = 'done') AS revenue
    FROM src_accounts AS account LEFT JOIN live ON live.id = account.id
)
SELECT country, tier, count(*) AS accounts,
       CAST(coalesce(sum(seats), 0) AS BIGINT) AS seats,
       CAST(sum(places) AS BIGINT) AS places,
       CAST(sum(visits) AS BIGINT) AS visits,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(22, 2)) AS revenue
FROM activity
GROUP BY 1, 2
