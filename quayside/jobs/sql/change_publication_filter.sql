SELECT 'core' AS publication, lsn, source_table, op, row_id
FROM change_feed WHERE source_table IN ('public.accounts', 'public.places', 'public.visits')
UNION
SELECT 'restricted', lsn, source_table, op, row_id
FROM change_feed WHERE source_table IN ('private.accounts', 'public.accounts')
