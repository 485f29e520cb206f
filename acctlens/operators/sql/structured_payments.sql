WITH pieces AS (
    FROM (${payments}) WHERE amt_twd < 500000
), days AS (
    SELECT DISTINCT from_acct AS acct, txn_date FROM pieces
)
SELECT acct, days.txn_date, count(*) AS txn_count, sum(amt_twd) AS amt_twd_sum,
    max(amt_twd) AS max_amt_twd
FROM days JOIN pieces
    ON from_acct = acct AND pieces.txn_date BETWEEN days.txn_date - 2 AND days.txn_date
GROUP BY ALL
HAVING round(amt_twd_sum, 4) >= 500000
