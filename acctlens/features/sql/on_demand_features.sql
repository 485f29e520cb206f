-- The features of every account in the on-demand profile.
WITH legs AS (
    SELECT * REPLACE (is_in OR acct IS NOT DISTINCT FROM partner AS is_in), 0 AS part
    FROM (${all_legs})
    WHERE is_out OR acct IS DISTINCT FROM partner
)
SELECT * EXCLUDE (part, amounts) REPLACE (
    coalesce(total_amt_twd, 0) AS total_amt_twd,
    CASE amounts WHEN 1 THEN 0 ELSE big_amt_count_twd END AS big_amt_count_twd,
    incoming_count / greatest(1, outgoing_count) AS incoming_outgoing_ratio)
FROM (${leg_features})
JOIN (SELECT acct, count(amt_twd) AS amounts FROM legs GROUP BY acct) USING (acct)
