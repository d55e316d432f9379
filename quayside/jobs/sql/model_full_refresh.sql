SELECT place_id, CAST(strftime(ts, '%Y%m') AS INTEGER) AS month_id,
       count(*) AS visits,
       count(DISTINCT account_id) AS accounts,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS amount
FROM src_visits
WHERE status = 'done'
GROUP BY 1, 2
