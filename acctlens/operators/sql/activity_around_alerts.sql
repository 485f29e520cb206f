SELECT txn_date - first_alert AS day_offset,
    count(DISTINCT acct) AS active_accounts,
    count(*) FILTER (is_in) AS incoming_count,
    count(*) FILTER (is_out) AS outgoing_count,
    coalesce(sum(amt_twd) FILTER (is_in), 0) AS incoming_amt_twd,
    coalesce(sum(amt_twd) FILTER (is_out), 0) AS outgoing_amt_twd
FROM (${all_legs})
JOIN (SELECT acct, min(alert_day) AS first_alert FROM acct_alerts GROUP BY acct) USING (acct)
WHERE day_offset IS NOT NULL
GROUP BY day_offset
