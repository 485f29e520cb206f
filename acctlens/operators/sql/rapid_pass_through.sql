WITH legs AS (
    FROM (${all_legs}) WHERE moment IS NOT NULL AND partner IS DISTINCT FROM acct
), waits AS (
    SELECT sent.acct, sent.amt_twd, sent.moment - received.moment AS wait
    FROM (FROM legs WHERE is_out) sent
    ASOF JOIN (FROM legs WHERE is_in) received
        ON sent.acct = received.acct AND sent.moment >= received.moment
)
SELECT acct, count(*) AS matched_count, median(wait) AS median_wait_seconds,
    count(*) FILTER (wait <= 3600) AS rapid_count,
    coalesce(sum(amt_twd) FILTER (wait <= 3600), 0) AS rapid_amt_twd
FROM waits
GROUP BY acct
