SELECT acct, partner, is_out::INT AS is_out, amt_twd, txn_date, txn_hour, self_flag,
    channel_type, currency_type
FROM (${all_legs})
