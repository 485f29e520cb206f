-- One row per non-null end of a transfer, with all that is known about the transfer.
WITH timed AS (${timed_transfers})
SELECT from_acct AS acct, to_acct AS partner, true AS is_out, false AS is_in, *
FROM timed WHERE from_acct IS NOT NULL
UNION ALL
SELECT to_acct, from_acct, false, true, *
FROM timed WHERE to_acct IS NOT NULL
