SELECT DISTINCT ON (acct, txn_date) acct, txn_date,
    count(*) OVER week AS txn_count_7d, coalesce(sum(amt_twd) OVER week, 0) AS amt_twd_sum_7d,
    count(*) OVER month AS txn_count_30d, coalesce(sum(amt_twd) OVER month, 0) AS amt_twd_sum_30d,
    count(*) OVER quarter AS txn_count_90d,
    coalesce(sum(amt_twd) OVER quarter, 0) AS amt_twd_sum_90d
FROM (${all_legs})
WHERE txn_date IS NOT NULL
WINDOW week AS (PARTITION BY acct ORDER BY txn_date RANGE 7 PRECEDING),
    month AS (PARTITION BY acct ORDER BY txn_date RANGE 30 PRECEDING),
    quarter AS (PARTITION BY acct ORDER BY txn_date RANGE 90 PRECEDING)
