SELECT id, account_id, ts, status, amount
FROM src_visits
WHERE (ts < TIMESTAMP '2023-10-01'
       OR ts < TIMESTAMP '2024-01-01' AND (status = 'cancelled' OR amount < 0)) IS NOT TRUE
