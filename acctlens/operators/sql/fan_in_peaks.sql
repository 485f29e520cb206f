WITH paid AS (
    SELECT to_acct AS acct, from_acct, txn_date FROM transfers
    WHERE from_acct != to_acct AND txn_date IS NOT NULL
), windows AS (
    SELECT acct, peak_day, count(DISTINCT from_acct) AS peak_senders, count(*) AS peak_transfers
    FROM (SELECT DISTINCT acct, txn_date AS peak_day FROM paid) JOIN paid USING (acct)
    WHERE txn_date BETWEEN peak_day - 7 AND peak_day
    GROUP BY ALL
)
FROM windows
JOIN (SELECT acct, count(DISTINCT from_acct) AS all_senders FROM paid GROUP BY acct) USING (acct)
QUALIFY row_number() OVER (PARTITION BY acct ORDER BY peak_senders DESC, peak_day) = 1
