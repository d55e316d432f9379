SELECT id,
       regexp_replace(username, '.', '*', 'gs') AS username,
       regexp_replace(bio, '.', '*', 'gs') AS bio,
       if(password IS NULL, NULL, '********') AS password,
       if(email IS NULL, NULL, '********') AS email,
       CAST(NULL AS SMALLINT) AS age,
       CAST(NULL AS TIMESTAMP) AS modified_at,
       country
FROM src_accounts
