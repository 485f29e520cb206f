-- The roster's accounts, verbatim.
SELECT DISTINCT acct FROM acct_roster WHERE acct IS NOT NULL
