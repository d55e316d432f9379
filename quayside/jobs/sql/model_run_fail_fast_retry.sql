WITH built AS (
    SELECT 'stg_visits' AS model_name, NULL AS if_broken, count(*) AS row_count, sum(amount) AS total
    FROM src_visits
    UNION ALL
    SELECT 'fct_visits', 'error', count(*), sum(amount)
    FROM src_visits WHERE account_id IS NOT NULL
    UNION ALL
    SELECT 'agg_accounts', 'skipped', count(DISTINCT account_id), sum(amount)
    FROM src_visits WHERE account_id IS NOT NULL
),
models AS (
    SELECT model_name, row_count, CAST(coalesce(total, 0) AS DECIMAL(22, 2)) AS amount,
           if(EXISTS (FROM src_visits WHERE account_id IS NULL), if_broken, NULL) AS failure
    FROM built
)
SELECT 1 AS attempt, model_name, coalesce(failure, 'success') AS status,
       if(failure IS NULL, row_count, NULL) AS row_count,
       if(failure IS NULL, amount, NULL) AS amount
FROM models
UNION ALL
SELECT 2, model_name, if(failure IS NULL, 'reused', 'success'), row_count, amount FROM models
