WITH accounts AS (
    SELECT id, username, coalesce(modified_at < TIMESTAMP '2024-01-01', false) AS is_old,
           if(is_old, age, NULL) AS age, if(is_old, NULL, country) AS country
    FROM src_accounts
)
SELECT 'append_new_columns' AS policy_name, id, username, age, country,
       'id,username,age,country' AS table_columns
FROM accounts
UNION ALL
SELECT 'ignore', id, username, age, NULL, 'id,username,age' FROM accounts
UNION ALL
SELECT 'fail', id, username, age, NULL, 'id,username,age' FROM accounts WHERE is_old
UNION ALL
SELECT 'sync_all_columns', id, username, NULL, country, 'id,username,country' FROM accounts
