WITH sides AS (
    SELECT to_acct AS acct, 'senders' AS side, from_acct AS partner
    FROM transfers WHERE from_acct != to_acct
    UNION SELECT from_acct, 'receivers', to_acct FROM transfers WHERE from_acct != to_acct
), theirs AS (
    SELECT sides.acct, side, features.* EXCLUDE (acct, label, channel_type_mode)
    FROM sides JOIN (${account_features}) features ON features.acct = partner
)
SELECT acct, side, count(*) AS partner_count, avg(COLUMNS(* EXCLUDE (acct, side))) AS "mean_\0"
FROM theirs
GROUP BY acct, side
