WITH changes AS (
    SELECT DISTINCT *, TRY_CAST(new_row AS JSON) AS payload, source_table[8:] AS destination
    FROM change_feed
    WHERE source_table IN ('public.accounts', 'public.visits')
      AND (op = 'D' OR json_type(TRY_CAST(new_row AS JSON)) = 'OBJECT')
),
log AS (
    SELECT destination, row_id AS id, lsn, op, payload FROM changes
    UNION ALL
    SELECT destination, old_id, lsn, 'D', NULL FROM changes WHERE op = 'U' AND old_id <> row_id
),
newest AS (
    SELECT * FROM log QUALIFY lsn = max(lsn) OVER (PARTITION BY destination, id)
),
accounts AS (
    SELECT id, country FROM src_accounts
    WHERE id NOT IN (SELECT id FROM newest WHERE destination = 'accounts')
    UNION ALL
    SELECT id, payload ->> 'country' FROM newest WHERE destination = 'accounts' AND op <> 'D'
),
tiers AS (
    SELECT id, tier FROM replica_profiles
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _version DESC, _synced_at DESC) = 1
        AND _is_deleted = 0
),
current_visits AS (
    SELECT account_id, ts, status, amount FROM src_visits
    WHERE id NOT IN (SELECT id FROM newest WHERE destination = 'visits')
    UNION ALL
    SELECT CAST(payload ->> 'account_id' AS BIGINT), CAST(payload ->> 'ts' AS TIMESTAMP),
           payload ->> 'status', CAST(payload ->> 'amount' AS DECIMAL(12, 2))
    FROM newest WHERE destination = 'visits' AND op <> 'D'
)
SELECT CAST(strftime(ts, '%Y%m') AS INTEGER) AS month_id, country, tier,
       count(*) AS visits,
       count(DISTINCT account_id) AS accounts,
       CAST(coalesce(sum(if(status = 'done', amount, 0)), 0) AS DECIMAL(22, 2)) AS revenue
FROM current_visits
LEFT JOIN accounts ON accounts.id = account_id
LEFT JOIN tiers ON tiers.id = accounts.id
WHERE ts >= TIMESTAMP '2023-09-01'
GROUP BY 1, 2, 3
