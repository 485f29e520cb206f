SELECT acct, count(*) AS reports, count(DISTINCT raw) AS spellings,
    min(alert_day) AS first_alert_day, max(alert_day) AS last_alert_day
FROM (${cleaned_alerts})
GROUP BY acct
