-- The months in which the mart does not hold exactly the visits of its fact table.
SELECT month_id
FROM (
    SELECT month_id, visits FROM fct_account_months
    UNION ALL
    SELECT month_id, -visits FROM mart_monthly_revenue
)
GROUP BY month_id
HAVING sum(visits) <> 0
