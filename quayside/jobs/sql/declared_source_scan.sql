SELECT id, if(age BETWEEN 0 AND 255, age, NULL) AS age, username,
       if(modified_at >= TIMESTAMP '1970-01-01' AND modified_at < TIMESTAMP '2106-02-07 06:28:16',
          date_trunc('second', modified_at), NULL) AS modified_at
FROM src_accounts
