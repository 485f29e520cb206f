-- The enriched transfers with their moment, in seconds since the start of day 1.
SELECT *, (txn_date - 1)::BIGINT * 86400 + txn_hour * 3600
    + try_cast(split_part(txn_time, ':', 2) AS INT) * 60
    + try_cast(split_part(txn_time, ':', 3) AS INT) AS moment
FROM (${enrich_transfers})
