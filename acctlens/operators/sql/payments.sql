-- The dated transfers of a positive amount from a known account to any but itself.
SELECT from_acct, to_acct, txn_date, amt_twd
FROM (${enrich_transfers})
WHERE from_acct IS NOT NULL AND from_acct IS DISTINCT FROM to_acct
    AND txn_date IS NOT NULL AND amt_twd > 0
