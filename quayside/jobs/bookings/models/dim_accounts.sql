-- Each live account with its tier. The project file masks the email.
SELECT id AS account_id, email, country, tier
FROM accounts_current
LEFT JOIN stg_tiers ON stg_tiers.account_id = id
