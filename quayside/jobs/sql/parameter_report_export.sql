SELECT id, account_id, ts, status, amount
FROM src_visits
WHERE status IN ('done', 'missed', 'x'' or ''1''=''1')
  AND ts >= TIMESTAMP '2023-11-01'
  AND amount >= 10
