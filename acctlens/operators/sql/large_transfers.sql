SELECT acct, partner, is_out::INT AS is_out, txn_date, txn_time, amt_twd,
    median(amt_twd) OVER own AS median_twd,
    median(amt_twd) OVER own + 3 * coalesce(stddev_samp(amt_twd) OVER own, 0) AS threshold_twd
FROM (${all_legs})
WINDOW own AS (PARTITION BY acct)
QUALIFY amt_twd >= threshold_twd - 1e-9 * abs(threshold_twd)
