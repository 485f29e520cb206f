-- The first roster entry that names an account.
FROM acct_roster WHERE acct IS NOT NULL ORDER BY pos LIMIT 1
