WITH RECURSIVE links AS (
    SELECT unnest([from_acct, to_acct]) AS src, unnest([to_acct, from_acct]) AS dst
    FROM transfers
    WHERE is_self_txn = 'Y' AND from_acct != to_acct
), reach (acct, member) AS (
    SELECT src, src FROM links
    UNION
    SELECT acct, dst FROM reach JOIN links ON src = member
)
SELECT acct, min(member) AS owner_id, count(*) AS group_size,
    count(*) FILTER (member IN (${alerted})) AS alerted_accounts
FROM reach
GROUP BY acct
