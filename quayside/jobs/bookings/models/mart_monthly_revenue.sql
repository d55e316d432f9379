-- Visits, visiting accounts and revenue per month, country and tier.
SELECT month_id, country, tier,
       sum(visits) AS visits,
       count(account_id) AS accounts,
       coalesce(sum(revenue), 0) AS revenue
FROM fct_account_months
LEFT JOIN dim_accounts USING (account_id)
GROUP BY ALL
