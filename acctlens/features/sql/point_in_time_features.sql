WITH legs AS (
    FROM (SELECT *, unnest([30, 60, 90]) AS part FROM (${batch_legs})) WHERE load_day <= part
)
SELECT part AS cutoff_day, * EXCLUDE (part, first_alert),
    coalesce(first_alert <= part + 30, false)::INT AS label
FROM (${leg_features})
LEFT JOIN (SELECT acct, min(alert_day) AS first_alert FROM acct_alerts GROUP BY acct) USING (acct)
WHERE first_alert IS NULL OR first_alert > part
