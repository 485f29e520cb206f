-- The alerts whose id is not empty once cleaned.
WITH spellings AS (SELECT acct AS raw FROM acct_alerts)
SELECT clean AS acct, raw, alert_day
FROM acct_alerts JOIN (${cleaned_spellings}) ON raw = acct
WHERE clean != ''
