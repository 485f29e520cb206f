SELECT acct, txn_count, incoming_count, outgoing_count, incoming_amt_twd_sum, outgoing_amt_twd_sum,
    max_amt_twd, night_ratio, last_day, txn_count_7d, amt_twd_sum_7d
FROM (${batch_features})
JOIN (SELECT acct, max(txn_date) AS last_day FROM (${all_legs}) GROUP BY acct) USING (acct)
