SELECT CAST(grouping(country, status, month_id) AS INTEGER) AS rolled_up, country, status, month_id,
       count(*) AS visits,
       count(DISTINCT account_id) AS accounts,
       CAST(sum(amount) AS DECIMAL(22, 2)) AS amount
FROM (SELECT *, CAST(strftime(ts, '%Y%m') AS INTEGER) AS month_id FROM src_visits)
LEFT JOIN src_accounts ON src_accounts.id = account_id
GROUP BY CUBE (country, status, month_id)
HAVING count(*) > 0
