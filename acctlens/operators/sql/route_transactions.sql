WITH watchlist AS (SELECT acct FROM (${cleaned_alerts}))
SELECT * EXCLUDE (raw_from, raw_to), CASE
    WHEN from_acct IN (FROM watchlist) AND to_acct IN (FROM watchlist) THEN 'both'
    WHEN from_acct IN (FROM watchlist) THEN 'from_only'
    WHEN to_acct IN (FROM watchlist) THEN 'to_only'
    ELSE 'neither' END AS route
FROM (${cleaned_transfers})
