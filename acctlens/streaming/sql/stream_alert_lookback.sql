SELECT acct, alert_day,
    count(*) FILTER (is_in) AS incoming_count,
    count(*) FILTER (is_out) AS outgoing_count,
    coalesce(sum(amt_twd) FILTER (is_in), 0) AS incoming_amt_twd,
    coalesce(sum(amt_twd) FILTER (is_out), 0) AS outgoing_amt_twd
FROM (SELECT DISTINCT acct, alert_day FROM acct_alerts) JOIN (${all_legs}) USING (acct)
WHERE txn_date BETWEEN alert_day - 30 AND alert_day
GROUP BY acct, alert_day
