-- One row per account and numeric feature.
FROM (SELECT acct, label, COLUMNS(* EXCLUDE (acct, label, channel_type_mode))::DOUBLE
    FROM (${account_features}))
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (acct, label))))
