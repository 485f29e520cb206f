SELECT txn_date, txn_hour,
    count(*) FILTER (load_day - txn_date <= 3) AS txn_count,
    coalesce(sum(amt_twd) FILTER (load_day - txn_date <= 3), 0) AS amt_twd_sum,
    count(*) FILTER (load_day - txn_date > 3) AS late_count
FROM (${timed_transfers})
WHERE moment IS NOT NULL
GROUP BY txn_date, txn_hour
