WITH changes AS (
    SELECT DISTINCT *, TRY_CAST(new_row AS JSON) AS payload
    FROM change_feed
    WHERE source_table IN ('public.accounts', 'public.visits')
      AND (op = 'D' OR json_type(TRY_CAST(new_row AS JSON)) = 'OBJECT')
),
newest AS (
    SELECT * FROM changes QUALIFY lsn = max(lsn) OVER (PARTITION BY source_table, row_id)
),
accounts AS (
    SELECT id, country FROM src_accounts
    WHERE id NOT IN (SELECT row_id FROM newest WHERE source_table = 'public.accounts')
    UNION ALL
    SELECT row_id, payload ->> 'country'
    FROM newest WHERE source_table = 'public.accounts' AND op <> 'D'
),
current_visits AS (
    SELECT account_id, ts, status, amount FROM src_visits
    WHERE id NOT IN (SELECT row_id FROM newest WHERE source_table = 'public.visits')
    UNION ALL
    SELECT CAST(payload ->> 'account_id' AS BIGINT), CAST(payload ->> 'ts' AS TIMESTAMP),
           payload ->> 'status', CAST(payload ->> 'amount' AS DECIMAL(12, 2))
    FROM newest WHERE source_table = 'public.visits' AND op <> 'D'
)
SELECT CAST(strftime(ts, '%Y%m%d') AS INTEGER) AS date_id, country,
       count(*) AS visits,
       count(DISTINCT account_id) AS accounts,
       count(account_id) - count(accounts.id) AS orphan_visits,
       CAST(coalesce(sum(if(status = 'done', amount, 0)), 0) AS DECIMAL(22, 2)) AS revenue
FROM current_visits LEFT JOIN accounts ON accounts.id = account_id
GROUP BY 1, 2
