SELECT t.*,
    coalesce(factor, 1) AS fx_factor,
    txn_amt * fx_factor AS amt_twd,
    CASE WHEN regexp_full_match(txn_time, '\d{1,2}:\d{1,2}:\d{1,2}')
        AND try_cast(split_part(txn_time, ':', 1) AS INT) < 24
        AND try_cast(split_part(txn_time, ':', 2) AS INT) < 60
        AND try_cast(split_part(txn_time, ':', 3) AS INT) < 60
    THEN try_cast(split_part(txn_time, ':', 1) AS INT) END AS txn_hour,
    (CASE is_self_txn WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END)::DOUBLE AS self_flag
FROM (${typed_transfers}) t LEFT JOIN (${quoted_factors}) USING (currency_type)
