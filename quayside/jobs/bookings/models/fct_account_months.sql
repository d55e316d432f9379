-- One row per account and month, so that a busy account weighs no more in later joins.
SELECT account_id, month_id(ts) AS month_id,
       count(*) AS visits,
       sum(amount) FILTER (WHERE status = 'done') AS revenue
FROM app_visits
WHERE month_id(ts) >= :first_month
GROUP BY ALL
