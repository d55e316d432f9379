WITH owners AS (
    SELECT DISTINCT account_id AS id, account_id IN (SELECT id FROM src_accounts) AS found
    FROM src_places
    WHERE account_id IS NOT NULL
)
SELECT 'deploy' AS command, id, if(found, 'resume', 'create') AS outcome FROM owners
UNION ALL
SELECT 'delete', id, 'delete' FROM owners WHERE found
UNION ALL
SELECT 'pause', id, 'not_found' FROM owners WHERE NOT found
UNION ALL
SELECT 'pause', id, 'pause' FROM owners WHERE NOT EXISTS (FROM owners WHERE NOT found)
UNION ALL
SELECT 'resume', id, 'resume' FROM src_accounts WHERE country = 'XA'
