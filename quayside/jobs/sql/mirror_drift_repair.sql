SELECT 'accounts' AS destination, id, username, country FROM end_accounts
UNION ALL BY NAME
SELECT 'places' AS destination, id, longitude, latitude FROM end_places
UNION ALL BY NAME
SELECT 'visits' AS destination, id, account_id, ts, amount FROM end_visits
