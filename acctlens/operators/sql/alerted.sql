-- The alerted accounts, verbatim.
SELECT DISTINCT acct FROM acct_alerts WHERE acct IS NOT NULL
