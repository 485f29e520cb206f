SELECT acct, count(*) AS leg_count, count(*) FILTER (lost) AS lost_legs,
    count(DISTINCT partner) FILTER (lost) AS lost_partners,
    coalesce(sum(amt_twd) FILTER (lost), 0) AS lost_amt_twd,
    lost_legs = leg_count AS vanishes
FROM (SELECT *, partner IN (${cohort}) AS lost FROM (${all_legs}))
WHERE acct NOT IN (${cohort})
GROUP BY acct
HAVING lost_legs > 0
