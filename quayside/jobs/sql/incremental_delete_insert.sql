SELECT account_id, CAST(strftime(ts, '%Y%m%d') AS INTEGER) AS date_id,
       count(*) AS visits,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS amount,
       max(max(if(modified_at < TIMESTAMP '2024-02-01', 1, 2)))
           OVER (PARTITION BY account_id) AS _run_id
FROM src_visits
GROUP BY 1, 2
