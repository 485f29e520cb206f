WITH flows AS (
    SELECT from_acct, to_acct, count(*) AS txn_count, coalesce(sum(amt_twd), 0) AS amt_twd_sum,
        min(txn_date) AS first_day, max(txn_date) AS last_day
    FROM (${enrich_transfers})
    WHERE from_acct != to_acct
    GROUP BY ALL
)
SELECT flows.*, coalesce(back.txn_count, 0) AS reverse_count,
    coalesce(back.amt_twd_sum, 0) AS reverse_amt_twd_sum
FROM flows LEFT JOIN flows back ON back.from_acct = flows.to_acct AND back.to_acct = flows.from_acct
