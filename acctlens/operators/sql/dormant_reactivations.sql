WITH legs AS (FROM (${all_legs}) WHERE txn_date IS NOT NULL), wakes AS (
    SELECT acct, txn_date AS wake_day,
        txn_date - lag(txn_date) OVER (PARTITION BY acct ORDER BY txn_date) AS gap_days
    FROM (SELECT DISTINCT acct, txn_date FROM legs)
    QUALIFY gap_days > 30
)
SELECT acct, wake_day, gap_days, count(*) AS txn_count,
    coalesce(sum(amt_twd) FILTER (is_in), 0) AS incoming_amt_twd,
    coalesce(sum(amt_twd) FILTER (is_out), 0) AS outgoing_amt_twd
FROM wakes JOIN legs USING (acct)
WHERE txn_date BETWEEN wake_day AND wake_day + 7
GROUP BY ALL
