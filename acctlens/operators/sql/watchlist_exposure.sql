WITH watchlist AS (SELECT acct FROM (${cleaned_alerts})), valued AS (
    SELECT from_acct, to_acct, txn_amt * coalesce(factor, 1) AS amt_twd
    FROM (${cleaned_transfers}) LEFT JOIN (${quoted_factors}) USING (currency_type)
), sides AS (
    SELECT from_acct AS acct, to_acct AS partner, true AS is_out, amt_twd FROM valued
    UNION ALL
    SELECT to_acct, from_acct, false, amt_twd FROM valued WHERE from_acct != to_acct
)
SELECT acct,
    count(DISTINCT partner) FILTER (listed) AS listed_partners,
    count(*) FILTER (listed AND is_out) AS sent_count,
    coalesce(sum(amt_twd) FILTER (listed AND is_out), 0) AS sent_amt_twd,
    count(*) FILTER (listed AND NOT is_out) AS received_count,
    coalesce(sum(amt_twd) FILTER (listed AND NOT is_out), 0) AS received_amt_twd,
    (sent_count + received_count) / count(*) AS exposure_ratio
FROM (SELECT *, partner IN (FROM watchlist) AS listed FROM sides)
WHERE acct != '' AND acct NOT IN (FROM watchlist)
GROUP BY acct
HAVING listed_partners > 0
