SELECT coalesce(CAST(strftime(ts, '%Y%m') AS INTEGER), 0) AS month_id, account_id,
       count(*) AS row_count,
       first(id ORDER BY ts NULLS LAST, id) AS first_id,
       last(id ORDER BY ts NULLS LAST, id) AS last_id,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS amount
FROM src_visits
GROUP BY 1, 2
