WITH paused AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY acct ORDER BY moment) > 1800 AS after_pause
    FROM (${all_legs})
    WHERE moment IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY acct ORDER BY moment) AS burst
    FROM paused
)
SELECT acct, min(moment) AS start_second, max(moment) AS end_second, count(*) AS leg_count,
    coalesce(sum(amt_twd), 0) AS amt_twd_sum
FROM numbered
GROUP BY acct, burst
HAVING leg_count >= 3
