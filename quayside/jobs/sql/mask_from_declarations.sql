WITH declared AS (
    SELECT table_name AS model_name, column_name, coalesce(masking_policy, '') AS policy_name
    FROM declared_columns
    WHERE table_name IN ('accounts_support', 'accounts_public', 'accounts_draft')
      AND column_name IN ('username', 'email', 'bio')
    QUALIFY bool_and(policy_name IN ('', 'full_mask', 'static_mask', 'null_mask', 'domain_mask'))
        OVER (PARTITION BY table_name)
),
clear AS (
    SELECT id, unnest(['username', 'email', 'bio']) AS column_name,
           unnest([username, email, bio]) AS content
    FROM src_accounts
)
SELECT model_name, column_name, id,
       CASE policy_name
           WHEN '' THEN content
           WHEN 'full_mask' THEN regexp_replace(content, '.', '*', 'gs')
           WHEN 'static_mask' THEN if(content IS NULL, NULL, '********')
           WHEN 'domain_mask' THEN '***' || regexp_extract(content, '@[^@]*$')
       END AS masked
FROM declared JOIN clear USING (column_name)
