WITH RECURSIVE inside AS (FROM (${route_transactions}) WHERE route = 'both'), links AS (
    SELECT from_acct AS src, to_acct AS dst FROM inside UNION SELECT to_acct, from_acct FROM inside
), reach (acct, member) AS (
    SELECT acct, acct FROM (${cleaned_alerts})
    UNION
    SELECT acct, dst FROM reach JOIN links ON src = member
)
SELECT acct, min(member) AS ring_id, count(DISTINCT member) AS ring_size,
    count(from_acct) AS ring_transfers
FROM reach LEFT JOIN inside ON from_acct = member
GROUP BY acct
